SELECT id_ocs, cs24 AS k, us24 AS u, round(area / 10000 * 1000) / 1000 AS s
FROM cover WHERE geom IS NOT NULL
