WITH points AS (
    SELECT neighborhood AS chart, mean_ghg AS label, ghg_intensity AS x
    FROM $unified_neighborhoods JOIN $neighborhood_emitters USING (neighborhood) WHERE place <= 15
)
SELECT * RENAME (chart AS neighborhood, label AS mean_ghg) FROM $box_figures
