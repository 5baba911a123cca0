WITH cells AS (FROM $numeric_cells),
     pairs AS (
         SELECT a.variable AS column_a, b.variable AS column_b,
                if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
         FROM cells a JOIN cells b ON a.report_id = b.report_id AND a.variable < b.variable
     )
SELECT column_a, column_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       coalesce(abs(pearson) > 0.9, false) AS is_high
FROM pairs GROUP BY column_a, column_b
