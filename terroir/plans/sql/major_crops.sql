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
)
SELECT * FROM selector
