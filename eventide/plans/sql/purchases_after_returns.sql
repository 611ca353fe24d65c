WITH trades AS (SELECT customer_id, event_type, event_ts, max(id) AS id FROM event_log GROUP BY ALL)
SELECT again.customer_id, again.event_uuid, again.id, again.event_ts AS bought_at, back.event_ts AS returned_at, back.id AS return_id,
       initial.event_ts AS first_bought_at, initial.id AS first_id
FROM event_log again
ASOF JOIN (FROM trades WHERE event_type = 'RETURN') back
  ON again.customer_id = back.customer_id AND again.event_ts > back.event_ts
ASOF JOIN (FROM trades WHERE event_type = 'BUY') initial
  ON back.customer_id = initial.customer_id AND back.event_ts > initial.event_ts
WHERE again.event_type = 'BUY'
  AND again.event_ts <= back.event_ts + INTERVAL 14 DAY
  AND back.event_ts <= initial.event_ts + INTERVAL 14 DAY
