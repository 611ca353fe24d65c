SELECT customer_id, CAST(sum(w) AS BIGINT) AS count
FROM (SELECT customer_id,
             CASE WHEN event_type = 'BUY' THEN 1 WHEN event_type = 'RETURN' THEN -1 ELSE 0 END AS w
      FROM event_log)
GROUP BY customer_id
HAVING sum(w) <> 0
