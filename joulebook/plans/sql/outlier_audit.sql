WITH incoming AS (FROM $recomputed_reports),
     tested AS (
         SELECT report_id, variable, 'zscore' AS method, x, abs(z) > 4 AS flagged, z FROM $log_zscores
         UNION ALL SELECT report_id, variable, 'iqr', x, flag = 1, NULL FROM $fence_flags
     )
SELECT variable, method, count(x) AS n_obs, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (flagged AND is_protected) AS n_protected,
       count(reason) FILTER (flagged) AS n_removed, max(abs(z)) AS max_abs_z
FROM tested JOIN $outliers_marked USING (report_id)
GROUP BY variable, method
