WITH homes AS (SELECT * FROM listings WHERE latitud BETWEEN 4.4 AND 4.9 AND longitud BETWEEN -74.3 AND -74),
places AS (SELECT * FROM landmarks WHERE latitud BETWEEN 4.4 AND 4.9 AND longitud BETWEEN -74.3 AND -74),
distances AS (
    SELECT codigo, kind, landmark_id,
           2 * 6371000 * asin(sqrt(
               sin(radians(p.latitud - h.latitud) / 2) ** 2
               + cos(radians(h.latitud)) * cos(radians(p.latitud)) * sin(radians(p.longitud - h.longitud) / 2) ** 2
           )) AS metres
    FROM homes h, places p
    WHERE kind IS NOT NULL
)
SELECT codigo, kind, min_by(landmark_id, (metres, landmark_id)) AS landmark_id, min(metres) AS distance_m
FROM distances
GROUP BY codigo, kind
