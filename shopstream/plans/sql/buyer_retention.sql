WITH active AS (
    SELECT DISTINCT userid, date_trunc('week', event_time)::DATE AS week
    FROM timed_events WHERE event = 'order_completed' AND userid IS NOT NULL
),
first AS (SELECT userid, min(week) AS cohort_week FROM active GROUP BY userid),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY cohort_week),
weeks AS (
    SELECT s.*, unnest(generate_series(cohort_week::TIMESTAMP, (SELECT max(week) FROM active)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week
    FROM sizes s
),
buyers AS (SELECT cohort_week, week, count(*) AS buyer_count FROM active JOIN first USING (userid) GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_after, cohort_size, coalesce(buyer_count, 0) AS buyer_count,
    coalesce(buyer_count, 0)::DOUBLE / cohort_size AS retention
FROM weeks LEFT JOIN buyers USING (cohort_week, week)
