WITH points AS (
    SELECT variable AS chart, '' AS label, x FROM $numeric_cells
    WHERE variable NOT IN ('data_year', 'council_district', 'latitude', 'longitude', 'year_built',
                           'largest_use_gfa', 'second_use_gfa', 'third_use_gfa', 'ghg_intensity')
)
SELECT * EXCLUDE (label) RENAME (chart AS variable) FROM $box_figures
