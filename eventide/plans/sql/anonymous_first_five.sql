SELECT CAST(rn AS INTEGER) AS rn, customer_id, id, event_type, staff_id
FROM (SELECT *, row_number() OVER (ORDER BY event_ts, event_uuid, id) AS rn
      FROM event_log WHERE customer_id = 'anonymous')
WHERE rn <= 5
