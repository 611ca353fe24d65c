WITH counted AS (
  SELECT CAST(event_ts AS DATE) AS day, customer_id, count(*) AS events FROM event_log GROUP BY ALL)
SELECT day, rank, customer_id, events
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY events DESC, customer_id) AS rank FROM counted)
WHERE rank <= 10
