WITH entries AS (
    SELECT code_culture, nom_culture, nom_chapitre
    FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY code_culture ORDER BY num_chapitre DESC NULLS FIRST, pos DESC
        ) AS rn
        FROM (SELECT *, ROW_NUMBER() OVER () AS pos FROM crop_codes)
    )
    WHERE rn = 1
)
SELECT p.code_cultu, COALESCE(e.nom_culture, p.code_cultu) AS nom_culture,
    CASE WHEN e.nom_chapitre IS NULL THEN 'Autres'
         WHEN length(e.nom_chapitre) > 32 THEN substr(e.nom_chapitre, 1, 30) || '…'
         ELSE e.nom_chapitre END AS chapitre,
    round(p.area / 10000 * 1000) / 1000 AS surface_ha
FROM parcels p LEFT JOIN entries e ON p.code_cultu = e.code_culture
WHERE p.nom_officiel = 'L''Édéfavu' AND p.geom IS NOT NULL
ORDER BY surface_ha DESC NULLS LAST
