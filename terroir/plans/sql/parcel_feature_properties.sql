SELECT id_parcel, code_cultu AS k, round(area / 10000 * 1000) / 1000 AS s
FROM parcels WHERE geom IS NOT NULL
