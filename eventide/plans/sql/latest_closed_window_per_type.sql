-- Ten-second windows every five seconds, closed by 2026-02-15 00:00:00 UTC.
SELECT event_type, max_by(n, window_end) AS count
FROM (SELECT s + INTERVAL 10 SECOND AS window_end, event_type, count(*) AS n
      FROM (SELECT time_bucket(INTERVAL 5 SECOND, event_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
                   - k * INTERVAL 5 SECOND AS s, event_type
            FROM event_log, (VALUES (0), (1)) o(k))
      GROUP BY s, event_type)
WHERE window_end <= TIMESTAMPTZ '2026-02-15 00:00:00+00'
GROUP BY event_type
