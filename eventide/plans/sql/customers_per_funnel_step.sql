WITH pairs AS (
    SELECT v.customer_id, v.event_ts AS viewed, min(b.event_ts) AS filled
    FROM event_log v JOIN event_log b ON v.customer_id = b.customer_id AND b.event_ts > v.event_ts
         AND b.event_ts <= v.event_ts + INTERVAL 7 DAYS AND v.event_type = 'VIEW' AND b.event_type = 'BASKET_ADD'
    GROUP BY v.customer_id, v.event_ts
)
SELECT 1 AS step, 'VIEW' AS event_type, count(DISTINCT customer_id) AS customers FROM event_log WHERE event_type = 'VIEW'
UNION ALL SELECT 2, 'BASKET_ADD', count(DISTINCT customer_id) FROM pairs
UNION ALL SELECT 3, 'BUY', count(DISTINCT customer_id) FROM pairs p
WHERE EXISTS (FROM event_log e WHERE e.customer_id = p.customer_id AND e.event_type = 'BUY'
              AND e.event_ts > p.filled AND e.event_ts <= p.viewed + INTERVAL 7 DAYS)
