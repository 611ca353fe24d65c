SELECT event_type AS event, count(*) AS count FROM event_log GROUP BY event_type
