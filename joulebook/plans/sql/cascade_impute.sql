WITH incoming AS (FROM building_reports) FROM $gaps_filled
