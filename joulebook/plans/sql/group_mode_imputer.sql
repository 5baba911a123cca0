WITH cells AS (
    SELECT report_id, primary_property_type AS type, variable, text,
           count(text) OVER (PARTITION BY variable, text) AS in_all,
           count(text) FILTER (type IS NOT NULL) OVER (PARTITION BY variable, text, type) AS in_type
    FROM building_reports
    UNPIVOT INCLUDE NULLS (text FOR variable IN (building_type, neighborhood, zip_code, largest_use_type))
), filled AS (
    SELECT report_id, variable, coalesce(
        text,
        first_value(if(in_type > 0, text, NULL)) OVER (PARTITION BY variable, type ORDER BY in_type DESC, text),
        first_value(text) OVER (PARTITION BY variable ORDER BY in_all DESC, text)) AS result
    FROM cells
)
FROM (PIVOT filled ON variable IN ('building_type', 'neighborhood', 'zip_code', 'largest_use_type') USING max(result))
