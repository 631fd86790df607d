WITH marked AS (
    SELECT 'file_' || file_id AS source, line_text, regexp_replace(line_text, '^\x{FEFF}', '') AS unmarked,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM listing_lines
),
split AS (
    SELECT *, if(is_header, unmarked, line_text) || ',' AS line,
           regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens,
           CASE WHEN line != ',' AND array_to_string(tokens, ',') || ',' = line
                THEN [if(token LIKE '"%', replace(token[2:-2], '""', '"'), token) FOR token IN tokens] END AS fields
    FROM marked
),
profiled AS (
    SELECT unnest(['precio_venta', 'precio_arriendo', 'administracion', 'area', 'habitaciones', 'banos', 'parqueaderos',
                   'estrato', 'latitud', 'longitud', 'distancia_estacion_tm_m', 'distancia_parque_m']) AS col_name,
           unnest(range(1, 13)) AS position
),
stored AS (
    SELECT 'listings' AS source,
           [precio_venta, precio_arriendo, administracion, area, habitaciones, banos, parqueaderos, estrato,
            latitud, longitud] AS numbers,
           [distancia_estacion_tm_m, distancia_parque_m] AS texts
    FROM listings
    UNION ALL
    SELECT 'listing_feed',
           [precio_venta, precio_arriendo, administracion, area, habitaciones, banos, parqueaderos, estrato],
           [latitud, longitud, distancia_estacion_tm_m, distancia_parque_m]
    FROM listing_feed
),
cells AS (
    SELECT source, col_name, numbers[position] AS number,
           if(position > len(numbers), texts[position - len(numbers)], NULL) AS text
    FROM stored, profiled
    UNION ALL
    SELECT source, col_name, NULL, body.fields[list_position(header.fields, col_name)]
    FROM split body JOIN split header USING (source), profiled
    WHERE header.is_header AND body.unmarked != header.unmarked AND len(body.fields) = len(header.fields)
),
typed AS (
    SELECT source, col_name, trim(text, ' ') != '' AS written,
           CASE WHEN isfinite(number) THEN number
                WHEN regexp_full_match(replace(text, ',', '.'), ${plain_decimal}) THEN replace(text, ',', '.')::DOUBLE
           END AS value
    FROM cells
),
exports AS (
    SELECT source, col_name, list_contains(fields, col_name) IS TRUE AS present FROM split, profiled WHERE is_header
    UNION ALL
    SELECT unnest(['listings', 'listing_feed']), col_name, true FROM profiled
)
SELECT source, col_name, present, count(typed.source) AS row_count,
       count(typed.source) FILTER (value IS NULL AND written IS NOT TRUE) AS missing_count,
       count(typed.source) FILTER (value IS NULL AND written) AS unreadable_count,
       min(value) AS min_value, max(value) AS max_value
FROM exports LEFT JOIN typed USING (source, col_name)
GROUP BY ALL
