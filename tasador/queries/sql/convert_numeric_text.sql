WITH cells AS (
    SELECT capture_id, col_name, raw_text, regexp_replace(replace(raw_text, ',', '.'), '[^0-9.-]', '', 'g') AS digits
    FROM (SELECT DISTINCT * FROM listing_feed)
    UNPIVOT INCLUDE NULLS (raw_text FOR col_name IN (
        tipo_propiedad, latitud, longitud, distancia_estacion_tm_m, distancia_parque_m, localidad, barrio, sector,
        antiguedad, jacuzzi, permite_mascotas))
)
SELECT capture_id, col_name, raw_text, if(regexp_full_match(digits, ${plain_decimal}), digits::DOUBLE, NULL) AS parsed
FROM cells
QUALIFY bool_or(regexp_matches(raw_text, '[0-9],[0-9]')) OVER (PARTITION BY col_name)
