-- The rows of "incoming" with presence flags, the repaired largest use and the registry's verdicts.
SELECT * REPLACE (coalesce(largest_use_type, primary_property_type, 'Unknown') AS largest_use_type),
       (second_use_type IS NOT NULL)::INT AS is_mixed_use,
       (energy_star IS NOT NULL)::INT AS has_score,
       coalesce(regexp_matches(outlier, '[^\t-\r\x{85}\p{Z}]'), false) AS is_marked,
       compliance_status IS DISTINCT FROM 'Compliant' AS is_refused
FROM incoming
