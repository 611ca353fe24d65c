WITH rows AS (
    SELECT customer_id, event_uuid, id, event_ts AS valid_from, 0 AS changed, NULL AS written_at, NULL AS change_seq, event_type, staff_id
    FROM event_log
    UNION ALL
    SELECT customer_id, event_uuid, id, written_at, 1, written_at, change_seq, event_type, staff_id FROM log_changes
)
SELECT customer_id, event_uuid, id, (row_number() OVER versions)::INT AS version, valid_from,
       lead(valid_from) OVER versions AS valid_to, event_type, staff_id
FROM rows WINDOW versions AS (PARTITION BY customer_id, event_uuid, id ORDER BY changed, written_at, change_seq)
