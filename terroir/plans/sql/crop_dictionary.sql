SELECT code_culture, nom_culture, num_chapitre, nom_chapitre, categorie_surf_agricole, categorie_ecoregime
FROM crop_codes ORDER BY num_chapitre NULLS LAST, code_culture NULLS LAST
