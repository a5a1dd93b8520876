SELECT COALESCE(d.nom_culture, p.code_cultu) AS nom_culture, SUM(p.area) / 10000 AS surface_ha
    FROM parcels p LEFT JOIN crop_codes d ON p.code_cultu = d.code_culture WHERE p.code_cultu IS NOT NULL GROUP BY 1
ORDER BY surface_ha DESC NULLS LAST
