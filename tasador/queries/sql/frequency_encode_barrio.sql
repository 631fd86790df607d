WITH shares AS (
    SELECT barrio, count(*) / (SELECT count(barrio) FROM listings) AS barrio_share
    FROM listings WHERE barrio IS NOT NULL GROUP BY barrio
),
pooled AS (
    SELECT if(barrio_share > 0.01, barrio, 'Otros') AS barrio_grouped,
           count(*) / (SELECT count(*) FROM listings) AS group_share
    FROM listings LEFT JOIN shares USING (barrio)
    GROUP BY barrio_grouped
),
grouped AS (
    SELECT DISTINCT capture_id, barrio, barrio_share, if(barrio_share > 0.01, barrio, 'Otros') AS barrio_grouped
    FROM listing_feed LEFT JOIN shares USING (barrio)
)
SELECT grouped.*, coalesce(group_share, 0) AS barrio_freq_encoded FROM grouped LEFT JOIN pooled USING (barrio_grouped)
