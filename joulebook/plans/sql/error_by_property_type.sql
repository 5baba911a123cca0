SELECT run_id, primary_property_type, count(*) AS n, avg(miss) AS mean_error, q1, median(miss) AS median_error, q3,
       count(*) FILTER (miss < q1 - 1.5 * (q3 - q1) OR miss > q3 + 1.5 * (q3 - q1)) AS n_outliers,
       (row_number() OVER (PARTITION BY run_id ORDER BY round(mean_error, 9) DESC, primary_property_type))::INT
           AS error_rank
FROM (
    SELECT *, abs(r) AS miss, quantile_cont(abs(r), 0.25) OVER peers AS q1, quantile_cont(abs(r), 0.75) OVER peers AS q3
    FROM $matched_predictions WHERE primary_property_type IS NOT NULL
    WINDOW peers AS (PARTITION BY run_id, primary_property_type)
)
GROUP BY run_id, primary_property_type, q1, q3
