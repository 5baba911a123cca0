SELECT run_id, axis, if(high = low, 0, least(floor((x - low) * 30 / (high - low)), 29))::INT AS bin_no,
       count(*) AS n, avg(predicted_log) AS mean_predicted, avg(r) AS mean_residual, stddev_samp(r) AS std_residual
FROM (
    SELECT *, min(x) OVER chart AS low, max(x) OVER chart AS high
    FROM (SELECT *, unnest(['residual', 'predicted']) AS axis, unnest([r, predicted_log]) AS x
          FROM $matched_predictions)
    WINDOW chart AS (PARTITION BY run_id, axis)
)
GROUP BY ALL
