amenities AS (
    SELECT codigo, coalesce(sum(if(regexp_full_match(flag, ${plain_decimal}), flag::DOUBLE, 0)), 0) AS amenities_score
    FROM (
        SELECT codigo, unnest([jacuzzi, permite_mascotas] || [gimnasio, ascensor, conjunto_cerrado, piscina,
                               salon_comunal, terraza, vigilancia, chimenea]::VARCHAR[]) AS flag
        FROM listings
    )
    GROUP BY codigo
)
