WITH active AS (SELECT DISTINCT customer_id, date_trunc('week', event_ts)::DATE AS week FROM event_log),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY customer_id),
counts AS (
    SELECT cohort_week, week, count(*) AS customers FROM active JOIN cohorts USING (customer_id) GROUP BY cohort_week, week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, customers,
       customers / (SELECT count(*) FROM cohorts c WHERE c.cohort_week = counts.cohort_week) AS share
FROM counts
