-- Each report once per cleaning step that it reaches.
SELECT 'scope_filter' AS step, report_id, reason, matches FROM $scope_step
UNION ALL SELECT 'physical_checks', report_id, reason, matches FROM $physical_step
UNION ALL SELECT 'outlier_filter', report_id, reason, matches FROM $outlier_step
UNION ALL SELECT 'compliance_filter', report_id, reason, matches FROM $compliance_step
