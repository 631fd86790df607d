WITH ${signals}
SELECT score_id, model, codigo, actual, predicted, gap, gap_pct, signal, confidence FROM signals
