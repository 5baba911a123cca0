SELECT variable, count(x) AS n, count(*) - n AS n_missing, count(*) FILTER (x < 0) AS n_negative,
       count(*) FILTER (x = 0) AS n_zero, avg(x) AS mean, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum, stddev_samp(x) AS std,
       CASE WHEN n >= 3 THEN if(minimum = maximum, 0, skewness(centred)) END AS skewness,
       CASE WHEN n >= 4 THEN if(minimum = maximum, 0, kurtosis(centred)) END AS kurtosis
FROM (SELECT *, x - avg(x) OVER (PARTITION BY variable) AS centred FROM $numeric_cells)
GROUP BY variable
