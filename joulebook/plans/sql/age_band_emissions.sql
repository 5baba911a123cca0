WITH bands AS (
    SELECT 'era' AS scheme, unnest([1, 2, 3, 4, 5]) AS band_no,
           unnest(['Pre-1950', '1950-1979', '1980-1999', '2000-2009', '2010-2016']) AS band
    UNION ALL
    SELECT 'age_group', unnest([1, 2, 3, 4, 5]), unnest(['New', 'Mid-Aged', 'Aged', 'Old', 'Very Old'])
), placed AS (
    SELECT unnest(['era', 'age_group']) AS scheme, unnest([era, age_group]) AS band, report_id, total_ghg
    FROM $dated_reports
)
SELECT scheme, band_no, band, count(report_id) AS n_reports, avg(total_ghg) AS mean_ghg
FROM bands LEFT JOIN placed USING (scheme, band) GROUP BY ALL
