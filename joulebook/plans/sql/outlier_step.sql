-- The third step of a cleaning run.
WITH plausible AS (SELECT * EXCLUDE (reason, matches) FROM $physical_step WHERE reason IS NULL)
FROM (WITH incoming AS (FROM plausible) FROM $outliers_marked)
