SELECT run_id, count(*) AS n, if(min(y) < max(y), 1 - avg(r * r) / var_pop(y), NULL) AS r2, avg(abs(r)) AS mae,
       avg(r * r) AS mse, sqrt(mse) AS rmse, 100 * avg(abs(r / nullif(y, 0))) AS mape,
       count(*) FILTER (y = 0) AS n_zero, median(abs(r)) AS median_error, max(abs(r)) AS max_error,
       if(min(y) < max(y), 1 - var_pop(r) / var_pop(y), NULL) AS explained_variance,
       if(min(y) < max(y), regr_slope(predicted_log, y), NULL) AS fit_slope,
       if(min(y) < max(y), regr_intercept(predicted_log, y), NULL) AS fit_intercept,
       avg(abs(total_ghg - exp(predicted_log) + 1)) AS mae_tons,
       sqrt(avg((total_ghg - exp(predicted_log) + 1) ** 2)) AS rmse_tons
FROM $matched_predictions GROUP BY run_id
