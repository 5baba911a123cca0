-- The rows of "incoming" after both stages of median imputation.
WITH numbers AS (
    SELECT report_id, primary_property_type, council_district::DOUBLE AS council_district, latitude,
           longitude, year_built::DOUBLE AS year_built, n_buildings, n_floors, gfa_total, gfa_parking,
           gfa_building, largest_use_gfa, second_use_gfa, third_use_gfa, energy_star, site_eui, site_eui_wn,
           source_eui, source_eui_wn, site_energy, site_energy_wn, steam_kbtu, elec_kwh, elec_kbtu,
           gas_therms, gas_kbtu, total_ghg, ghg_intensity
    FROM incoming
), by_type AS (
    SELECT report_id,
           coalesce(COLUMNS(* EXCLUDE (report_id, primary_property_type)),
                    median(COLUMNS(* EXCLUDE (report_id, primary_property_type)))
                        FILTER (primary_property_type IS NOT NULL) OVER (PARTITION BY primary_property_type))
    FROM numbers
), overall AS (
    SELECT report_id, coalesce(COLUMNS(* EXCLUDE (report_id)), median(COLUMNS(* EXCLUDE (report_id))) OVER ())
    FROM by_type
)
SELECT * REPLACE (round_even(n_floors, 0) AS n_floors) FROM overall
