WITH ${signals}
SELECT model, format('{:.1f}%', 100 * count(*) FILTER (abs(gap_pct) > 5) / count(*)) AS opportunity_pct,
       format('${:,}', round(coalesce(sum(actual) FILTER (gap_pct > 5), 0))::HUGEINT) AS investment,
       format('${:,}', round(coalesce(sum(abs(gap)) FILTER (gap_pct < -5), 0))::HUGEINT) AS total_overprice,
       format('{:.1f}%', coalesce(avg(-gap_pct) FILTER (gap_pct < -5), 0)) AS mean_overprice_pct
FROM latest
GROUP BY model
