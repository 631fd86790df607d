WITH levels AS (
    SELECT list_sort(list_distinct(list(antiguedad))) AS ages, list_sort(list_distinct(list(tipo_propiedad))) AS kinds
    FROM listings
)
SELECT DISTINCT capture_id, [if(antiguedad = age, 1, 0) FOR age IN ages] AS antiguedad_flags,
       [if(tipo_propiedad = kind, 1, 0) FOR kind IN kinds] AS tipo_propiedad_flags
FROM listing_feed, levels
