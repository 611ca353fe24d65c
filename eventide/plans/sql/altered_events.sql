WITH latest AS (
    SELECT DISTINCT ON (customer_id, event_uuid, id) * FROM log_changes
    ORDER BY customer_id, event_uuid, id, written_at DESC, change_seq DESC
)
SELECT CASE WHEN l.event_uuid IS NULL THEN 'added' ELSE 'changed' END AS change,
       n.customer_id, n.event_uuid, n.id, n.event_ts, n.event_type, n.staff_id
FROM latest n LEFT JOIN event_log l USING (customer_id, event_uuid, id)
WHERE l.event_uuid IS NULL OR n.event_ts <> l.event_ts
   OR n.event_type IS DISTINCT FROM l.event_type OR n.staff_id IS DISTINCT FROM l.staff_id
