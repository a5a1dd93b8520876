SELECT culture_d1, n, 100.0 * n / SUM(n) OVER () AS proportion
FROM (SELECT culture_d1, COUNT(*) AS n FROM parcels WHERE culture_d1 IS NOT NULL GROUP BY culture_d1)
ORDER BY n DESC
