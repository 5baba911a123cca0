SELECT report_id, building_id, primary_property_type, property_name, step, reason
FROM building_reports JOIN $step_outcomes USING (report_id)
WHERE reason IS NOT NULL
