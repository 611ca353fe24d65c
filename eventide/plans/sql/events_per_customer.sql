SELECT customer_id, count(*) AS count FROM event_log GROUP BY customer_id
