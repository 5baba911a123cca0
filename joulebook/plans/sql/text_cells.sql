-- The 17 text columns in long form, nulls included.
SELECT report_id, variable, text
FROM building_reports UNPIVOT INCLUDE NULLS (text FOR variable IN (
    building_type, primary_property_type, property_name, address, city, state_code, zip_code, tax_parcel_id,
    neighborhood, use_types, largest_use_type, second_use_type, third_use_type, years_certified,
    owner_comments, compliance_status, outlier))
