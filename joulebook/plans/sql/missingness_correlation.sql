WITH gaps AS (
    SELECT report_id, column_name, (number IS NULL AND text IS NULL)::INT AS gap FROM $source_cells
    QUALIFY min(gap) OVER (PARTITION BY column_name) < max(gap) OVER (PARTITION BY column_name)
)
SELECT a.column_name AS column_a, b.column_name AS column_b, sum(a.gap * b.gap)::BIGINT AS n_both_null,
       corr(a.gap, b.gap) AS correlation
FROM gaps a JOIN gaps b ON a.report_id = b.report_id AND a.column_name < b.column_name
GROUP BY ALL
