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
SELECT p.id_parcel, p.code_cultu AS k, COALESCE(e.nom_culture, p.code_cultu) AS nom_culture,
    COALESCE(e.nom_chapitre, 'Non classé') AS nom_chapitre
FROM parcels p LEFT JOIN entries e ON p.code_cultu = e.code_culture
WHERE p.geom IS NOT NULL
