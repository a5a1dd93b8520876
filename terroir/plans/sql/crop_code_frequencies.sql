SELECT COUNT(*) AS n, culture_d2 FROM parcels GROUP BY culture_d2
