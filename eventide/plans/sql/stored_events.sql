SELECT customer_id, event_ts, event_uuid, id, event_type, staff_id FROM event_log
