WITH slots AS (
    SELECT *, (row_number() OVER (ORDER BY part, label) - 1)::INT AS slot
    FROM (
        SELECT DISTINCT part, coalesce(label, 'missing') AS label
        FROM (SELECT unnest([1, 2, 3]) AS part, unnest([primary_property_type, building_type, neighborhood]) AS label
              FROM building_reports)
    )
)
SELECT log_id, (SELECT slot FROM slots WHERE part = 1 AND label = primary_property_type) AS type_slot,
       (SELECT slot FROM slots WHERE part = 2 AND label = building_type) AS building_slot,
       (SELECT slot FROM slots WHERE part = 3 AND label = neighborhood) AS neighborhood_slot,
       (SELECT count(*)::INT FROM slots) AS n_slots
FROM prediction_log
