WITH marked AS (
    SELECT file_id, line_no, line_text, regexp_replace(line_text, '^\x{FEFF}', '') AS unmarked,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM listing_lines
),
split AS (
    SELECT *, if(is_header, unmarked, line_text) || ',' AS line,
           regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens,
           CASE WHEN array_to_string(tokens, ',') || ',' = line
                THEN [if(token LIKE '"%', replace(token[2:-2], '""', '"'), token) FOR token IN tokens] END AS fields
    FROM marked
),
records AS (
    SELECT file_id, body.line_no, header.fields AS names, body.fields,
           trim(body.fields[list_position(names, 'codigo')], ' ') AS key_text,
           CASE WHEN list_has_all(names, ['codigo', 'precio_venta', 'area']) IS NOT TRUE THEN 'bad_header'
                WHEN len(body.fields) IS DISTINCT FROM len(names) THEN 'bad_line'
                WHEN NOT regexp_full_match(key_text, '[+-]?[0-9]+') OR try_cast(key_text AS BIGINT) IS NULL
                THEN 'bad_key' ELSE 'ok' END AS status
    FROM split body JOIN split header USING (file_id)
    WHERE header.is_header AND body.line_text != '' AND body.unmarked != header.unmarked
),
typed AS (
    SELECT *, if(status = 'ok', [nullif(field, '') FOR field IN fields], NULL) AS texts,
           [if(regexp_full_match(field, ${plain_decimal}), field::DOUBLE, NULL)
            FOR field IN [replace(text, ',', '.') FOR text IN texts]] AS numbers
    FROM records
)
SELECT file_id, line_no, status, if(status = 'ok', key_text::BIGINT, NULL) AS codigo,
       numbers[list_position(names, 'precio_venta')] AS precio_venta,
       numbers[list_position(names, 'area')] AS area,
       numbers[list_position(names, 'latitud')] AS latitud,
       numbers[list_position(names, 'longitud')] AS longitud,
       numbers[list_position(names, 'distancia_estacion_tm_m')] AS distancia_estacion_tm_m,
       texts[list_position(names, 'localidad')] AS localidad,
       texts[list_position(names, 'barrio')] AS barrio,
       texts[list_position(names, 'direccion')] AS direccion
FROM typed
