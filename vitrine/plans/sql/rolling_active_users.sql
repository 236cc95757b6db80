-- Distinct users per day, and distinct users and buyers per seven days.
WITH active AS {{active_days}}
SELECT
    calendar.event_day,
    count(*) FILTER (active.event_day = calendar.event_day) AS daily_users,
    count(DISTINCT user_id) AS weekly_users,
    count(DISTINCT user_id) FILTER (bought) AS weekly_buyers,
    daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT event_day FROM active) AS calendar
JOIN active ON active.event_day BETWEEN calendar.event_day - 6 AND calendar.event_day
GROUP BY calendar.event_day
