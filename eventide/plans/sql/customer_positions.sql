SELECT customer_id, event_uuid, id,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_ts, event_uuid, id) AS rn
FROM event_log
