SELECT COUNT(code_cultu) AS n FROM parcels
