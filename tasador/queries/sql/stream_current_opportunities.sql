WITH ${signals}
SELECT model, codigo, score_id, fecha, actual, predicted, gap_pct, signal FROM latest WHERE signal != 'MANTENER'
