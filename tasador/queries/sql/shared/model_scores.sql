-- Scores the rows of inputs (id, feature, x) with the saved models in chosen.
row_ids AS (SELECT DISTINCT id FROM inputs),
walk AS (
    SELECT model, id, tree, node FROM model_nodes JOIN chosen USING (model), row_ids WHERE node = 1
    UNION ALL
    SELECT step.*
    FROM (
        SELECT walk.model, walk.id, walk.tree,
               2 * walk.node + if(coalesce(x, fill_value, 0) <= threshold AND NOT isnan(threshold), 0, 1) AS node
        FROM walk
        JOIN model_nodes own USING (model, tree, node)
        LEFT JOIN inputs ON inputs.id = walk.id AND inputs.feature = own.feature
        LEFT JOIN model_terms terms ON terms.model = walk.model AND terms.feature = own.feature
    ) step
    SEMI JOIN model_nodes USING (model, tree, node)
),
parts AS (
    SELECT model, id, node_value AS part
    FROM (SELECT model, id, tree, max(node) AS node FROM walk GROUP BY ALL) JOIN model_nodes USING (model, tree, node)
    UNION ALL
    SELECT model, id, weight * coalesce(x, fill_value)
    FROM (SELECT * FROM model_terms, row_ids) LEFT JOIN inputs USING (id, feature)
    UNION ALL
    SELECT model, id, intercept FROM chosen, row_ids
),
scored AS (
    SELECT model, id, if(isfinite(total), total, NULL) AS prediction,
           CASE WHEN isfinite(total) THEN if(log_target, exp(greatest(least(total, 100), -100)) - 1, total)
           END AS predicted
    FROM (SELECT model, id, sum(part) AS total FROM parts GROUP BY ALL) JOIN chosen USING (model)
)
