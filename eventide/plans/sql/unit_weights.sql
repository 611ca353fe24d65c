SELECT customer_id, event_uuid, id, event_type, CAST(1 AS BIGINT) AS weight FROM event_log
