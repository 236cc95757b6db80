-- The activity of each daily cohort on the days after its first.
WITH members AS (SELECT *, min(event_day) OVER (PARTITION BY user_id) AS cohort_day FROM {{active_days}}),
sizes AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY ALL)
SELECT
    cohort_day,
    (event_day - cohort_day)::INTEGER AS days_after,
    cohort_size,
    count(*) AS active_users,
    count(*) FILTER (bought) AS buyers,
    count(*) / cohort_size AS retention
FROM members JOIN sizes USING (cohort_day)
GROUP BY cohort_day, event_day, cohort_size
