WITH pairs AS (
    SELECT variable, x, total_ghg AS y FROM $numeric_cells JOIN building_reports USING (report_id)
    WHERE variable != 'total_ghg'
)
SELECT * REPLACE (coalesce(n, 0) AS n),
       (row_number() OVER (ORDER BY round(abs(spearman), 6) DESC NULLS LAST, variable))::INT AS place,
       place <= 20 AS in_top
FROM (SELECT DISTINCT variable FROM pairs) LEFT JOIN $pair_correlations USING (variable)
