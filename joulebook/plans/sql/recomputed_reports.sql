-- The filed reports with the weather-normalised intensity computed anew.
SELECT * REPLACE (site_energy_wn / nullif(gfa_building, 0) AS site_eui_wn) FROM building_reports
