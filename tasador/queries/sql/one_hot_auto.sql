WITH pooled AS (
    SELECT * REPLACE (
        if(count(localidad) OVER (PARTITION BY localidad) BETWEEN 1 AND 9, 'OTROS', localidad) AS localidad)
    FROM listings
),
flags AS (
    SELECT codigo, col_name || '_' || category AS flag
    FROM pooled UNPIVOT (category FOR col_name IN (
        tipo_propiedad, distancia_estacion_tm_m, distancia_parque_m, localidad, barrio, sector, antiguedad, direccion,
        jacuzzi, permite_mascotas))
    QUALIFY count(DISTINCT category) OVER (PARTITION BY col_name) <= 10
)
SELECT codigo, localidad, coalesce(active, []) AS active_flags,
       (SELECT count(DISTINCT flag) FROM flags)::INT AS flag_count
FROM pooled LEFT JOIN (SELECT codigo, list(flag ORDER BY flag) AS active FROM flags GROUP BY codigo) USING (codigo)
