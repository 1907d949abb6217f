WITH visits AS (
    SELECT DISTINCT user_id, event_ts::DATE AS visited, min(event_ts::DATE) OVER (PARTITION BY user_id) AS joined
    FROM source_events
)
SELECT event_date, count(*) FILTER (visited = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (visited >= event_date - 6) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(*) FILTER (joined = event_date) AS new_users
FROM (SELECT DISTINCT visited AS event_date FROM visits) JOIN visits ON visited BETWEEN event_date - 27 AND event_date
GROUP BY event_date
