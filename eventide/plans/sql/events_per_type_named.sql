SELECT event_type, count(*) AS type_count FROM event_log GROUP BY event_type
