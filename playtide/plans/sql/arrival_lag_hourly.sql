SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS event_count,
       count(*) FILTER (lag_us < 0) AS dated_ahead,
       count(*) FILTER (lag_us >= 0 AND lag_us < 5000000) AS within_target,
       count(*) FILTER (lag_us >= 5000000) AS over_target,
       list(lag_us ORDER BY lag_us)[(50 * count(*) + 99) // 100] AS p50_lag_us,
       list(lag_us ORDER BY lag_us)[(99 * count(*) + 99) // 100] AS p99_lag_us, max(lag_us) AS max_lag_us
FROM (SELECT arrived_at, epoch_us(arrived_at) - epoch_us(event_ts) AS lag_us FROM first_copies)
GROUP BY hour_start
