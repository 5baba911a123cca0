WITH incoming AS (FROM building_reports), flagged AS (FROM $compliance_flagged)
SELECT report_id, is_mixed_use, has_score, largest_use_type, n_null, reason FROM $compliance_marked
