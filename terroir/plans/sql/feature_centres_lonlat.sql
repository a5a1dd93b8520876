SELECT p.id_parcel, ll.lon, ll.lat
FROM parcels p,
LATERAL (
        SELECT 3.0 + degrees(atan2(dx, dy) / 0.7256077650532695::DOUBLE) AS lon,
               degrees(chi + 0.0033565514853511427::DOUBLE * sin(2 * chi)
                       + 0.0000065718727752939625::DOUBLE * sin(4 * chi)
                       + 0.00000001764564364678164::DOUBLE * sin(6 * chi)
                       + 0.000000000053284785490533986::DOUBLE * sin(8 * chi)) AS lat
        FROM (
            SELECT dx, dy, pi() / 2 - 2 * atan(pow(sqrt(dx * dx + dy * dy) / 11754255.426096002::DOUBLE,
                                                  1 / 0.7256077650532695::DOUBLE)) AS chi
            FROM (SELECT (p.bbox.xmin + p.bbox.xmax) / 2 - 700000.0::DOUBLE AS dx, 12655612.049875984::DOUBLE - (p.bbox.ymin + p.bbox.ymax) / 2 AS dy)
        )
    ) ll
WHERE p.bbox IS NOT NULL
