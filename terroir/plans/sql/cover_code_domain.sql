SELECT CAST(ROW_NUMBER() OVER (ORDER BY code) AS INTEGER) AS position, code
FROM (SELECT DISTINCT cs24 AS code FROM cover WHERE cs24 IS NOT NULL)
