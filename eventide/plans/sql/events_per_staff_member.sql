SELECT staff_id, count(*) AS count FROM event_log GROUP BY staff_id
