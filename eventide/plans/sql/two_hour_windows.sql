-- Each row lies in the windows starting at its hour and one hour before.
SELECT s AS window_start, s + INTERVAL 2 HOUR AS window_end, event_type, count(*) AS count
FROM (SELECT time_bucket(INTERVAL 1 HOUR, event_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
             - k * INTERVAL 1 HOUR AS s, event_type
      FROM event_log, (VALUES (0), (1)) o(k))
GROUP BY s, event_type
