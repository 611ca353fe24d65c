SELECT count(*) AS count FROM event_log
