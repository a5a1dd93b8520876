SELECT * FROM parcels WHERE nom_officiel = 'L''Édéfavu'
