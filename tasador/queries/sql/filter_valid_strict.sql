WITH ${clean_listings}
SELECT * EXCLUDE (precio_m2, dataset) FROM valid
