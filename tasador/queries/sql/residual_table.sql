WITH ${scores}
SELECT score_id, model, dataset, codigo, e AS log_residual, actual, predicted, actual - predicted AS residual,
       min(least(actual, predicted)) OVER own AS range_min, max(greatest(actual, predicted)) OVER own AS range_max
FROM usable
WINDOW own AS (PARTITION BY model, dataset)
