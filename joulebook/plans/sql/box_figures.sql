-- The box-plot figures of x for each chart and label of "points".
SELECT chart, label, count(*) AS n, avg(x) AS mean, least(min(x) FILTER (inside), q1) AS low_whisker, q1,
       median(x) AS median, q3, greatest(max(x) FILTER (inside), q3) AS high_whisker,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.75) OVER box AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM points WHERE label IS NOT NULL AND x IS NOT NULL WINDOW box AS (PARTITION BY chart, label)
)
GROUP BY chart, label, q1, q3
