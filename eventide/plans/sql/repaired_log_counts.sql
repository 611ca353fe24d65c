WITH alike AS (
    SELECT event_type, event_ts, lag(event_ts) OVER (PARTITION BY customer_id, id, event_type, staff_id ORDER BY event_ts, event_uuid) AS before
    FROM event_log
),
logged AS (
    SELECT event_type, count(*) FILTER (WHERE event_ts <= before + INTERVAL 3 SECONDS) AS removed, count(*) AS stored
    FROM alike WHERE event_type IS NOT NULL GROUP BY event_type
)
SELECT event_type, coalesce(c.count, 0)::BIGINT AS old_count, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(stored - removed, 0)::BIGINT AS count
FROM event_counts c FULL JOIN logged USING (event_type)
