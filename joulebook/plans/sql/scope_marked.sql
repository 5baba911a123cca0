-- The rows of "incoming" with a harmonised class and the reason of the scope step.
SELECT * EXCLUDE (by_class, by_use)
       REPLACE (if(building_type = 'Nonresidential WA', 'NonResidential', building_type) AS building_type),
       CASE WHEN by_class AND by_use THEN 'Both Types Excluded'
            WHEN by_class THEN 'BuildingType Excluded'
            WHEN by_use THEN 'PrimaryPropertyType Excluded' END AS reason,
       MAP {'Both Types Excluded': by_class AND by_use,
            'BuildingType Excluded': by_class,
            'PrimaryPropertyType Excluded': by_use} AS matches
FROM (
    SELECT *,
           building_type IN ('Multifamily LR (1-4)', 'Multifamily MR (5-9)', 'Multifamily HR (10+)') AS by_class,
           primary_property_type IN ('Residence Hall', 'Senior Care Community', 'Low-Rise Multifamily') AS by_use
    FROM incoming
)
