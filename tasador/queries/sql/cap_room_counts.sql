WITH ${clean_listings},
${captures},
caps AS (SELECT quantile_cont(COLUMNS(['habitaciones', 'banos', 'parqueaderos']), 0.99) FROM clean)
SELECT capture_id, if(c.habitaciones > caps.habitaciones, caps.habitaciones, c.habitaciones) AS habitaciones,
       if(c.banos > caps.banos, caps.banos, c.banos) AS banos,
       if(c.parqueaderos > caps.parqueaderos, caps.parqueaderos, c.parqueaderos) AS parqueaderos,
       if(c.habitaciones > caps.habitaciones, 1, 0) + if(c.banos > caps.banos, 1, 0)
           + if(c.parqueaderos > caps.parqueaderos, 1, 0) AS capped
FROM captures c, caps
