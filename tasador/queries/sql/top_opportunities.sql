WITH ${signals}
SELECT model, signal,
       row_number() OVER (PARTITION BY model, signal ORDER BY abs(gap_pct) DESC, codigo)::INT AS place,
       codigo, actual, predicted, gap_pct, barrio, direccion, format('${:,}', round(actual)::BIGINT) AS price_text,
       coalesce(left(barrio, 15), 'N/A') || chr(10) || format('${}M', round_even(round(actual) / 1e6, 0)::BIGINT)
           AS chart_label
FROM latest LEFT JOIN listings USING (codigo)
WHERE signal != 'MANTENER'
QUALIFY place <= 10
