WITH names AS (SELECT COALESCE(d.nom_culture, p.code_cultu) AS nom_culture, SUM(p.area) / 10000 AS surface_ha
    FROM parcels p LEFT JOIN crop_codes d ON p.code_cultu = d.code_culture WHERE p.code_cultu IS NOT NULL GROUP BY 1),
flagged AS (
    SELECT names.*, COALESCE(CASE WHEN t.tot <> 0 THEN surface_ha / t.tot END >= 0.01, false) AS major
    FROM names, (SELECT SUM(surface_ha) AS tot FROM names) t
),
majors AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY surface_ha DESC NULLS LAST, nom_culture) AS INTEGER) AS position,
        nom_culture AS entry, false AS is_other
    FROM flagged WHERE major
),
selector AS (
    SELECT * FROM majors
    UNION ALL
    SELECT CAST((SELECT COUNT(*) FROM majors) + 1 AS INTEGER), 'Autres cultures (< 1 % chacune)', true
    WHERE EXISTS (SELECT 1 FROM flagged WHERE NOT major)
),
entries AS (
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
),
tagged AS (
    SELECT COALESCE(m.entry, 'Autres cultures (< 1 % chacune)') AS bucket, s
    FROM feats LEFT JOIN (SELECT entry FROM selector WHERE NOT is_other) m ON feats.nom_culture = m.entry
),
agg AS (SELECT bucket, COUNT(*) AS n, SUM(s) AS surface FROM tagged GROUP BY bucket),
tot AS (SELECT SUM(s) AS tot FROM feats)
SELECT selector.entry AS selection, COALESCE(agg.n, 0) AS n, COALESCE(agg.surface, 0) AS surface,
    CASE WHEN tot.tot > 0 THEN COALESCE(agg.surface, 0) / tot.tot ELSE 0 END AS part
FROM selector LEFT JOIN agg ON agg.bucket = selector.entry CROSS JOIN tot
