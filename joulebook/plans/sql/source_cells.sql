-- All 46 source columns in long form, nulls included.
SELECT report_id, variable AS column_name, x AS number, NULL::VARCHAR AS text,
       if(variable IN ('data_year', 'council_district', 'year_built'), 'int', 'double') AS data_type
FROM $numeric_cells
UNION ALL SELECT report_id, variable, NULL, text, 'string' FROM $text_cells
UNION ALL SELECT report_id, 'building_id', building_id, NULL, 'bigint' FROM building_reports
UNION ALL SELECT report_id, 'default_data', NULL, default_data::VARCHAR, 'boolean' FROM building_reports
