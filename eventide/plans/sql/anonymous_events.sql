SELECT customer_id, id, event_type, staff_id FROM event_log WHERE customer_id = 'anonymous'
