WITH cleaned AS (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM $clean_reports),
     figures AS (
         SELECT sum(len(cells) - list_count(cells))::DOUBLE AS gaps, count(*) FILTER (gfa_total <= 0) AS no_area,
                avg(abs(site_energy_wn / nullif(gfa_building, 0) - site_eui_wn)) AS by_building,
                avg(abs(site_energy_wn / nullif(gfa_total, 0) - site_eui_wn)) AS by_total,
                avg(gfa_building / nullif(gfa_total, 0)) AS share,
                count(*) FILTER (primary_property_type IN ('University', 'Hospital', 'Large Office')) AS large,
                100 * avg(if(n_floors = 1, 1, 0)) FILTER (is_campus = 1) AS one_floor
         FROM cleaned
     )
SELECT 'null_cells' AS check_name, gaps AS measured, gaps = 0 AS passed FROM figures
UNION ALL SELECT 'invalid_gfa', no_area, no_area = 0 FROM figures
UNION ALL SELECT 'eui_error_building', by_building, coalesce(by_building < 0.001, false) FROM figures
UNION ALL SELECT 'eui_error_total', by_total, coalesce(by_total > by_building, false) FROM figures
UNION ALL SELECT 'building_share', share, NULL FROM figures
UNION ALL SELECT 'protected_rows', large, NULL FROM figures
UNION ALL SELECT 'campus_one_floor_pct', one_floor, NULL FROM figures
UNION ALL SELECT 'energy_without_eui', count(*), count(*) = 0 FROM building_reports
          WHERE site_energy_wn > 0 AND (site_eui_wn IS NULL OR site_eui_wn = 0)
