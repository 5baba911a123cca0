SELECT report_id, gas + steam AS fossil_kbtu, fossil_kbtu / energy AS fossil_ratio,
       elec / energy AS electrification_rate, site_energy / area AS energy_intensity,
       fossil_kbtu / area AS fossil_intensity, elec / area AS elec_intensity, gas / area AS gas_intensity,
       steam / area AS steam_intensity, gas / nullif(elec + 1, 0) AS gas_to_elec,
       ln(if(gas_to_elec > -1, 1 + gas_to_elec, NULL)) AS log_gas_to_elec,
       ln(if(elec > -1, 1 + elec, NULL)) AS log_elec, ln(if(gas > -1, 1 + gas, NULL)) AS log_gas,
       ln(if(steam > -1, 1 + steam, NULL)) AS log_steam, ln(1 + if(site_energy < 0, 0, site_energy)) AS log_energy,
       gfa_total * site_eui AS size_intensity,
       CASE WHEN year_built < 1950 THEN '<1950' WHEN year_built < 1980 THEN '1950-1980'
            WHEN year_built < 2000 THEN '1980-2000' WHEN year_built >= 2000 THEN '>2000' END AS era
FROM (
    SELECT *, coalesce(elec_kbtu, 0) AS elec, coalesce(gas_kbtu, 0) AS gas, coalesce(steam_kbtu, 0) AS steam,
           if(gfa_total < 1, 1, gfa_total) + 1e-9 AS area, nullif(coalesce(site_energy, 0) + 1, 0) AS energy
    FROM building_reports
)
