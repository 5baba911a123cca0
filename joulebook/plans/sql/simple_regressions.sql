WITH cells AS (FROM $numeric_cells),
     pairs AS (
         SELECT response, predictor, if(b.x IS NULL, NULL, a.x) AS y, if(a.x IS NULL, NULL, b.x) AS x
         FROM (VALUES ('total_ghg', 'elec_kbtu'), ('total_ghg', 'gas_kbtu'), ('total_ghg', 'steam_kbtu'),
                      ('total_ghg', 'gfa_total'), ('ghg_intensity', 'gfa_total'), ('site_eui', 'site_eui_wn'),
                      ('source_eui', 'source_eui_wn'), ('site_energy', 'site_energy_wn')) fits(response, predictor)
         JOIN cells a ON a.variable = response
         JOIN cells b ON b.variable = predictor AND a.report_id = b.report_id
     )
SELECT response, predictor, count(x) AS n, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r2,
       if(predictor = response || '_wn', max(abs(y - x)), NULL) AS max_abs_diff
FROM pairs GROUP BY response, predictor
