SELECT cs24, us24, round(area / 10000 * 1000) / 1000 AS surface_ha
FROM cover WHERE nom_officiel = 'Brévaldin-les-Marais' AND geom IS NOT NULL
ORDER BY surface_ha DESC NULLS LAST
