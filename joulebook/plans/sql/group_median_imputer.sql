WITH fitted AS (
    SELECT primary_property_type, variable, x
    FROM building_reports UNPIVOT (x FOR variable IN (energy_star, gfa_total, gfa_parking))
), filled AS (
    SELECT log_id, variable, coalesce(x, of_type, of_all) AS value, if(whole, ceil(value), value) AS result
    FROM prediction_log UNPIVOT INCLUDE NULLS (x FOR variable IN (energy_star, gfa_total, gfa_parking))
    LEFT JOIN (SELECT primary_property_type, variable, median(x) AS of_type FROM fitted GROUP BY ALL)
        USING (primary_property_type, variable)
    LEFT JOIN (SELECT variable, median(x) AS of_all, bool_and(x = floor(x)) AS whole FROM fitted GROUP BY ALL)
        USING (variable)
)
FROM (PIVOT filled ON variable IN ('energy_star', 'gfa_total', 'gfa_parking') USING max(result) GROUP BY log_id)
