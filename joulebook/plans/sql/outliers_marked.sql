-- The rows of "incoming", whose intensity is already recomputed, with the reason of the outlier step.
SELECT *, coalesce(primary_property_type IN ('University', 'Hospital', 'Large Office'), false) AS is_protected,
       CASE WHEN is_protected THEN NULL
            WHEN extreme_count >= 4 THEN 'ZScoreSum≥4'
            WHEN iqr_critical THEN 'Critical IQR Outlier' END AS reason,
       MAP {'ZScoreSum≥4': extreme_count >= 4, 'Critical IQR Outlier': iqr_critical} AS matches
FROM incoming
JOIN (SELECT report_id, (count(*) FILTER (abs(z) > 4))::INT AS extreme_count FROM $log_zscores GROUP BY ALL)
     USING (report_id)
JOIN (SELECT report_id, max(flag) = 1 AS iqr_critical FROM $fence_flags
      WHERE variable IN ('site_eui', 'gfa_total') GROUP BY ALL) USING (report_id)
