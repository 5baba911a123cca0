WITH cells AS (
    SELECT variable, x FROM $numeric_cells WHERE x IS NOT NULL AND variable NOT IN ('data_year', 'council_district')
    UNION ALL SELECT 'total_ghg_below_700', total_ghg FROM building_reports WHERE total_ghg < 700
), ranges AS (
    SELECT variable, min(x) AS low, max(x) - min(x) AS span,
           CASE WHEN variable LIKE 'total_ghg%' THEN 80 WHEN variable = 'year_built' THEN 30 ELSE 50 END AS bins
    FROM cells GROUP BY variable
), counts AS (
    SELECT variable, if(span = 0, 0, least(floor((x - low) * bins / span), bins - 1)) AS bin_no, count(*) AS n
    FROM cells JOIN ranges USING (variable) GROUP BY ALL
)
SELECT variable, bin_no::INT AS bin_no, low + bin_no * span / bins AS bin_start, span / bins AS bin_width,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(if(span = 0, 1, bins))) AS bin_no FROM ranges) LEFT JOIN counts USING (variable, bin_no)
