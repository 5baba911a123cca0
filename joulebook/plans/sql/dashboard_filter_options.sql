WITH offered AS (SELECT DISTINCT year, type FROM $dashboard_choices)
SELECT DISTINCT 'year' AS filter, year::VARCHAR AS option, dense_rank() OVER (ORDER BY year DESC) AS place
FROM offered
UNION SELECT 'type', type, dense_rank() OVER (ORDER BY type) FROM offered WHERE type != 'All'
