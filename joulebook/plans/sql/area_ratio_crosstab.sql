WITH cells AS (
    SELECT compliance_status, unnest(['tolerated', 'intermediate', 'critical']) AS band,
           unnest([count(*) FILTER (ratio <= 1.05), count(*) FILTER (ratio > 1.05 AND ratio <= 1.3),
                   count(*) FILTER (ratio > 1.3)]) AS n_reports
    FROM (SELECT *, largest_use_gfa / gfa_total AS ratio FROM building_reports WHERE gfa_total > 0)
    WHERE ratio > 1 AND compliance_status IS NOT NULL
    GROUP BY compliance_status
)
SELECT *, 100 * n_reports / sum(n_reports) OVER () AS pct_total,
       100 * n_reports / sum(n_reports) OVER (PARTITION BY compliance_status) AS pct_status
FROM cells
