-- The first step of a cleaning run.
WITH incoming AS (FROM building_reports) FROM $scope_marked
