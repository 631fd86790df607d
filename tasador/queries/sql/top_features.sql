WITH ${importances}
SELECT model, feature, deployed,
       row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature)::INT AS place, importance
FROM importances
QUALIFY place <= 15
