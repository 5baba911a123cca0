-- The last step of a cleaning run, with imputation.
WITH arrived AS (FROM $flagged_inliers),
     filled AS (WITH incoming AS (FROM arrived WHERE NOT is_marked AND NOT is_refused) FROM $gaps_filled),
     flagged AS (
         SELECT arrived.report_id, building_id, data_year, building_type, primary_property_type, property_name,
                address, city, state_code, zip_code, tax_parcel_id, neighborhood, use_types, largest_use_type,
                second_use_type, third_use_type, years_certified, default_data, owner_comments,
                compliance_status, outlier, is_zero_floor, is_campus, extreme_count, is_mixed_use, has_score,
                is_marked, is_refused, filled.* EXCLUDE (report_id)
         FROM arrived LEFT JOIN filled USING (report_id)
     )
FROM $compliance_marked
