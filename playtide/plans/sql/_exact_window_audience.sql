-- The true figures that stream_approx_window_audience estimates.
SELECT window_end, count(*) AS inserts, count(DISTINCT user_id) AS users
FROM (SELECT user_id, date_trunc('minute', event_ts) + to_minutes(unnest(range(1, 11))) AS window_end FROM inserts)
GROUP BY window_end
