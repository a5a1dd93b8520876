WITH entries AS (
    SELECT code_culture, nom_culture, nom_chapitre
    FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY code_culture ORDER BY num_chapitre DESC NULLS FIRST, pos DESC
        ) AS rn
        FROM (SELECT *, ROW_NUMBER() OVER () AS pos FROM crop_codes)
    )
    WHERE rn = 1
),
feats AS (
    SELECT COALESCE(e.nom_culture, p.code_cultu) AS nom_culture, round(p.area / 10000 * 1000) / 1000 AS s
    FROM parcels p LEFT JOIN entries e ON p.code_cultu = e.code_culture
    WHERE p.geom IS NOT NULL
)
SELECT COUNT(*) FILTER (WHERE nom_culture = 'Blé tendre') AS n,
    COALESCE(SUM(s) FILTER (WHERE nom_culture = 'Blé tendre'), 0) AS surface,
    CASE WHEN SUM(s) > 0 THEN COALESCE(SUM(s) FILTER (WHERE nom_culture = 'Blé tendre'), 0) / SUM(s) ELSE 0 END AS part
FROM feats
