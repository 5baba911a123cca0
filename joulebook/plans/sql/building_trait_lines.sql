SELECT 'total_ghg' AS response, variable AS predictor, count(x + total_ghg) AS n,
       regr_slope(total_ghg, x) AS slope, regr_intercept(total_ghg, x) AS intercept, regr_r2(total_ghg, x) AS r2
FROM $numeric_cells JOIN building_reports USING (report_id)
WHERE variable IN ('year_built', 'n_floors', 'n_buildings', 'energy_star')
GROUP BY variable
