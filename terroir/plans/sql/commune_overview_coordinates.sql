WITH s AS (SELECT * FROM (WITH j AS (
    SELECT p.nom_officiel, p.code_insee_du_departement, p.code_cultu, p.area, p.bbox,
        COALESCE(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p LEFT JOIN crop_codes d ON p.code_cultu = d.code_culture
    WHERE p.nom_officiel IS NOT NULL
),
dom AS (
    SELECT nom_officiel, nom_chapitre,
        ROW_NUMBER() OVER (PARTITION BY nom_officiel ORDER BY SUM(area) DESC NULLS LAST, nom_chapitre) AS rk
    FROM j GROUP BY nom_officiel, nom_chapitre
),
c AS (
    SELECT nom_officiel AS commune, code_insee_du_departement AS departement,
        COUNT(*) AS n_parcelles, SUM(area) / 10000 AS surface_ha, COUNT(DISTINCT code_cultu) AS n_cultures,
        (AVG(bbox.xmin) + AVG(bbox.xmax)) / 2 AS x, (AVG(bbox.ymin) + AVG(bbox.ymax)) / 2 AS y
    FROM j GROUP BY nom_officiel, code_insee_du_departement
)
SELECT c.commune,
    trim(regexp_replace(lower(strip_accents(c.commune)), '[^a-z0-9]+', '-', 'g'), '-') AS slug,
    c.departement, c.n_parcelles, c.surface_ha, c.n_cultures, dom.nom_chapitre AS chapitre_dominant,
    ll.lon, ll.lat
FROM c JOIN dom ON dom.nom_officiel = c.commune AND dom.rk = 1,
LATERAL (
        SELECT 3.0 + degrees(atan2(dx, dy) / 0.7256077650532695::DOUBLE) AS lon,
               degrees(chi + 0.0033565514853511427::DOUBLE * sin(2 * chi)
                       + 0.0000065718727752939625::DOUBLE * sin(4 * chi)
                       + 0.00000001764564364678164::DOUBLE * sin(6 * chi)
                       + 0.000000000053284785490533986::DOUBLE * sin(8 * chi)) AS lat
        FROM (
            SELECT dx, dy, pi() / 2 - 2 * atan(pow(sqrt(dx * dx + dy * dy) / 11754255.426096002::DOUBLE,
                                                  1 / 0.7256077650532695::DOUBLE)) AS chi
            FROM (SELECT c.x - 700000.0::DOUBLE AS dx, 12655612.049875984::DOUBLE - c.y AS dy)
        )
    ) ll) WHERE lon IS NOT NULL AND lat IS NOT NULL),
m AS (SELECT AVG(lon) AS mean_lon, AVG(lat) AS mean_lat FROM s)
SELECT commune, departement, lon * cos(radians(mean_lat)) AS plot_x, lat AS plot_y, mean_lon, mean_lat
FROM s CROSS JOIN m
