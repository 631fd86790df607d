WITH ${signals}
SELECT model, count(*) AS analysed, count(*) FILTER (gap_pct > 5) AS buys, count(*) FILTER (gap_pct < -5) AS sells,
       100 * (buys + sells) / analysed AS opportunity_pct,
       coalesce(sum(actual) FILTER (gap_pct > 5), 0) AS investment,
       coalesce(sum(gap) FILTER (gap_pct > 5), 0) AS potential_gain,
       coalesce(avg(gap_pct) FILTER (gap_pct > 5), 0) AS mean_gain_pct,
       coalesce(max(gap_pct) FILTER (gap_pct > 5), 0) AS max_gain_pct,
       coalesce(sum(abs(gap)) FILTER (gap_pct < -5), 0) AS total_overprice,
       coalesce(avg(-gap_pct) FILTER (gap_pct < -5), 0) AS mean_overprice_pct,
       coalesce(max(-gap_pct) FILTER (gap_pct < -5), 0) AS max_overprice_pct
FROM latest
GROUP BY model
