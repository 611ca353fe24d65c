WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, event_uuid, id
                                 ORDER BY written_at DESC, change_seq DESC) AS r
    FROM log_changes)
  WHERE r = 1)
SELECT coalesce(c.customer_id, l.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NOT NULL THEN c.event_ts ELSE l.event_ts END AS event_ts,
       coalesce(c.event_uuid, l.event_uuid) AS event_uuid,
       coalesce(c.id, l.id) AS id,
       CASE WHEN c.customer_id IS NOT NULL THEN c.event_type ELSE l.event_type END AS event_type,
       CASE WHEN c.customer_id IS NOT NULL THEN c.staff_id ELSE l.staff_id END AS staff_id
FROM event_log l FULL OUTER JOIN latest c
  ON l.customer_id = c.customer_id AND l.event_uuid = c.event_uuid AND l.id = c.id
