WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', event_ts)::DATE AS active_week,
           min(date_trunc('week', event_ts)::DATE) OVER (PARTITION BY user_id) AS cohort_week
    FROM source_events
)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM visits JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, active_week, cohort_users
