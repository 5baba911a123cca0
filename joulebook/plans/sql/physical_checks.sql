WITH incoming AS (FROM building_reports)
SELECT report_id, site_energy_wn, source_eui_wn, site_eui_wn, n_floors, is_zero_floor, is_campus, reason
FROM $physics_marked
