-- Each row lies in the windows starting at its 5-second bucket and 5 s before.
SELECT s AS window_start, s + INTERVAL 10 SECOND AS window_end, event_type, count(*) AS count
FROM (SELECT time_bucket(INTERVAL 5 SECOND, event_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
             - k * INTERVAL 5 SECOND AS s, event_type
      FROM event_log, (VALUES (0), (1)) o(k))
GROUP BY s, event_type
