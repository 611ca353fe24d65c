SELECT customer_id, event_uuid, id, repeats_uuid
FROM (SELECT *, lag(event_ts) OVER alike AS before_ts, lag(event_uuid) OVER alike AS repeats_uuid
      FROM event_log
      WINDOW alike AS (PARTITION BY customer_id, id, event_type, staff_id ORDER BY event_ts, event_uuid))
WHERE event_ts <= before_ts + INTERVAL 3 SECOND
