WITH writes AS (SELECT DISTINCT * FROM count_writes),
stored AS (
    SELECT 'event_counts' AS table_name, event_type, count FROM event_counts
    UNION ALL SELECT 'running_count', event_type, count FROM running_count
    UNION ALL SELECT 'sliding_count', event_type, count FROM sliding_count
),
written AS (
    SELECT table_name, event_type, sum(count) AS total, max_by(count, (run, batch_id)) AS latest
    FROM writes GROUP BY table_name, event_type
)
SELECT table_name, event_type,
       (CASE WHEN table_name = 'event_counts' THEN coalesce(count, 0) + coalesce(total, 0)
             ELSE coalesce(latest, count) END)::BIGINT AS count
FROM stored FULL JOIN written USING (table_name, event_type)
