scores AS (
    SELECT *,
           if(isfinite(label), exp(greatest(least(label, 100), -100)) - 1, NULL) AS actual,
           if(isfinite(prediction), exp(greatest(least(prediction, 100), -100)) - 1, NULL) AS predicted
    FROM predictions
),
usable AS (SELECT *, label - prediction AS e FROM scores WHERE isfinite(label) AND isfinite(prediction))
