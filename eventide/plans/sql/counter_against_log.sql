SELECT event_type, sum(counted)::BIGINT AS counted, sum(logged)::BIGINT AS logged,
       (sum(counted) - sum(logged))::BIGINT AS difference
FROM (SELECT event_type, count AS counted, 0 AS logged FROM event_counts
      UNION ALL
      SELECT event_type, 0, 1 FROM event_log)
GROUP BY event_type
