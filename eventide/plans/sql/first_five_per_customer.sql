SELECT customer_id, CAST(rn AS INTEGER) AS rn, id, event_type, staff_id
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_ts, event_uuid, id) AS rn
      FROM event_log)
WHERE rn <= 5
