-- The filed reports with their construction era and their age group.
SELECT *, CASE WHEN year_built < 1950 THEN 1 WHEN year_built < 1980 THEN 2 WHEN year_built < 2000 THEN 3
               WHEN year_built < 2010 THEN 4 ELSE 5 END AS era_no,
       ['Pre-1950', '1950-1979', '1980-1999', '2000-2009', '2010-2016'][era_no] AS era,
       CASE WHEN older_by IS NOT NULL THEN if(span = 0, 3, greatest(ceil(5 * older_by / span), 1))::INT END
           AS age_no,
       ['New', 'Mid-Aged', 'Aged', 'Old', 'Very Old'][age_no] AS age_group
FROM (
    SELECT *, max(year_built) OVER () - year_built AS older_by,
           max(year_built) OVER () - min(year_built) OVER () AS span
    FROM building_reports
)
