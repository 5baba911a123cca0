WITH points AS (
    SELECT 'building_type' AS factor, building_type AS label, total_ghg AS x FROM building_reports
    WHERE total_ghg < 2500
    UNION ALL SELECT 'council_district', council_district::VARCHAR, total_ghg FROM building_reports
    UNION ALL SELECT 'primary_property_type', primary_property_type, total_ghg FROM building_reports
    WHERE primary_property_type IN (
        SELECT primary_property_type FROM building_reports WHERE primary_property_type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15)
)
SELECT factor, label, count(*) AS n, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std,
       (row_number() OVER (PARTITION BY factor ORDER BY median(x) DESC, label))::INT AS place
FROM points WHERE label IS NOT NULL AND x IS NOT NULL GROUP BY factor, label
