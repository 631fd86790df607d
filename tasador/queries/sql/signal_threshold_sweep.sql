WITH ${signals}
SELECT model, t AS threshold_pct, count(*) FILTER (gap_pct > t) AS buys, count(*) FILTER (gap_pct < -t) AS sells,
       count(*) - buys - sells AS holds, count(*) FILTER (abs(gap_pct) > 2 * t) AS high_confidence,
       coalesce(sum(actual) FILTER (gap_pct > t), 0) AS investment,
       coalesce(sum(gap) FILTER (gap_pct > t), 0) AS potential_gain
FROM (SELECT *, unnest([2, 5, 10, 15, 20]) AS t FROM latest)
GROUP BY model, t
