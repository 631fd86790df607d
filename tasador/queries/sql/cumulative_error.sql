WITH ${scores}
SELECT score_id, model, dataset, row_number() OVER so_far AS place, abs(e) AS abs_error,
       sum(abs(e)) OVER so_far / nullif(sum(abs(e)) OVER (PARTITION BY model, dataset), 0) AS cumulative_share
FROM usable
WINDOW so_far AS (PARTITION BY model, dataset ORDER BY abs(e), score_id)
