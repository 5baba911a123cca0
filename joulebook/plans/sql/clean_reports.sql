SELECT report_id, building_id, data_year, building_type, primary_property_type, property_name, address, city,
       state_code, zip_code, tax_parcel_id, council_district, neighborhood, latitude, longitude, year_built,
       n_buildings, n_floors, gfa_total, gfa_parking, gfa_building, use_types, largest_use_type,
       largest_use_gfa, energy_star, site_eui, site_eui_wn, source_eui, source_eui_wn, site_energy,
       site_energy_wn, steam_kbtu, elec_kwh, elec_kbtu, gas_therms, gas_kbtu, default_data, compliance_status,
       total_ghg, ghg_intensity, is_zero_floor, is_campus, extreme_count, is_mixed_use, has_score
FROM $compliance_step
WHERE reason IS NULL
