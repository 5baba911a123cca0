-- The second step of a cleaning run.
WITH kept AS (SELECT * EXCLUDE (reason, matches) FROM $scope_step WHERE reason IS NULL)
FROM (WITH incoming AS (FROM kept) FROM $physics_marked)
