WITH ${clean_listings}
SELECT * FROM clean
