SELECT commune, cs_top, surface_top, n_polygones,
    CAST(ROW_NUMBER() OVER (PARTITION BY commune ORDER BY surface_top DESC NULLS LAST, cs_top ASC NULLS LAST) AS INTEGER) AS rk
FROM (
    SELECT nom_officiel AS commune, regexp_extract(cs24, '^(CS[0-9]+)', 1) AS cs_top,
        SUM(area) AS surface_top, COUNT(*) AS n_polygones
    FROM cover WHERE nom_officiel IS NOT NULL GROUP BY ALL
)
