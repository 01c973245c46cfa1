-- The days above their series' upper quartile.
-- uses: densify_daily
SELECT site_no, item_no, sale_day, quantity, q3, (quantity > q3)::INT AS is_promo
FROM densify_daily
JOIN (SELECT site_no, item_no, quantile_cont(quantity, 0.75) AS q3 FROM densify_daily GROUP BY ALL)
    USING (site_no, item_no)
