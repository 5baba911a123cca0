WITH incoming AS (FROM $recomputed_reports)
SELECT report_id, extreme_count, iqr_critical, is_protected, reason FROM $outliers_marked
