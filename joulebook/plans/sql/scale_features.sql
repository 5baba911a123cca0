WITH learned AS (
    SELECT variable, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS std, median(x) AS middle,
           coalesce(nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0), 1) AS spread
    FROM $numeric_cells GROUP BY variable
)
SELECT log_id, variable, (x - mean) / std AS standard_scaled, (x - middle) / spread AS robust_scaled
FROM prediction_log UNPIVOT INCLUDE NULLS (
    x FOR variable IN (n_floors, n_buildings, energy_star, latitude, longitude, gfa_total, gfa_parking))
JOIN learned USING (variable)
