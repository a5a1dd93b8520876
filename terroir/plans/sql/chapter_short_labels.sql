SELECT nom_chapitre,
    CASE WHEN length(nom_chapitre) > 32 THEN substr(nom_chapitre, 1, 30) || '…' ELSE nom_chapitre END AS dashboard_label,
    CASE WHEN length(COALESCE(nom_chapitre, '')) > 42 THEN substr(nom_chapitre, 1, 41) || '…'
         ELSE COALESCE(nom_chapitre, '') END AS deck_label
FROM (SELECT nom_chapitre FROM crop_codes UNION SELECT 'Non classé')
