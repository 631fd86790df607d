WITH ${clean_listings}
SELECT * EXCLUDE (precio_m2) FROM loose
