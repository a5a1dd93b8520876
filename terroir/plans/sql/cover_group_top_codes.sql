SELECT cs_top, rank, code, n_polygones, surface_ha, part_surface
FROM (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY cs_top
        ORDER BY surface_ha DESC NULLS LAST, code ASC NULLS LAST) AS INTEGER) AS rank
    FROM (SELECT code, regexp_extract(code, '^(CS[0-9]+)', 1) AS cs_top, n_polygones, surface_ha,
    CASE WHEN SUM(surface_ha) OVER () <> 0 THEN surface_ha / SUM(surface_ha) OVER () END AS part_surface
FROM (SELECT cs24 AS code, COUNT(*) AS n_polygones, SUM(area) / 10000 AS surface_ha FROM cover GROUP BY cs24))
) WHERE rank <= 15
