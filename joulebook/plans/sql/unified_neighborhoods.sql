-- The filed reports that name a neighbourhood, with its spelling unified.
SELECT upper(regexp_replace(neighborhood, '\A[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g'))
           AS neighborhood,
       total_ghg, ghg_intensity
FROM building_reports WHERE neighborhood IS NOT NULL
