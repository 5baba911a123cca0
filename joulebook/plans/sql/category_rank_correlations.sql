WITH pairs AS (
    SELECT variable, text, dense_rank() OVER (PARTITION BY variable ORDER BY text NULLS FIRST) AS x, total_ghg AS y
    FROM $text_cells JOIN building_reports USING (report_id) WHERE total_ghg IS NOT NULL
)
SELECT variable, n, n_labels, spearman
FROM $pair_correlations
JOIN (SELECT variable, count(DISTINCT text) AS n_labels FROM pairs GROUP BY variable) USING (variable)
