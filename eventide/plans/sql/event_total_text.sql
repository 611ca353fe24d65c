SELECT CAST(count(*) AS VARCHAR) AS body FROM event_log
