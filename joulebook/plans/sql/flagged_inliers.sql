-- The rows that reach the last step of a cleaning run, with its flags.
WITH inliers AS (
    SELECT * EXCLUDE (reason, matches, iqr_critical, is_protected) FROM $outlier_step WHERE reason IS NULL
)
FROM (WITH incoming AS (FROM inliers) FROM $compliance_flagged)
