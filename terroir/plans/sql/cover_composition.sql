WITH groups AS (
    SELECT cs_top, SUM(COALESCE(surface_ha, 0)) AS surface_ha, SUM(n_polygones) AS n_polygones
    FROM (SELECT code, regexp_extract(code, '^(CS[0-9]+)', 1) AS cs_top, n_polygones, surface_ha,
    CASE WHEN SUM(surface_ha) OVER () <> 0 THEN surface_ha / SUM(surface_ha) OVER () END AS part_surface
FROM (SELECT cs24 AS code, COUNT(*) AS n_polygones, SUM(area) / 10000 AS surface_ha FROM cover GROUP BY cs24)) GROUP BY cs_top
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY surface_ha DESC, cs_top ASC NULLS LAST) AS INTEGER) AS rank,
    cs_top, surface_ha, n_polygones
FROM groups
