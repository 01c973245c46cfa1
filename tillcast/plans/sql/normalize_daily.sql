-- The daily panel with raw attributes filled forward, then backward.
-- uses: densify_daily
SELECT site_no, item_no, sale_day, densify_daily.quantity,
    coalesce(
        last_value(COLUMNS('_name$|^price_list$|_percentage$') IGNORE NULLS) OVER (series ORDER BY sale_day),
        last_value(COLUMNS('_name$|^price_list$|_percentage$') IGNORE NULLS) OVER (series ORDER BY sale_day DESC)
    )
FROM densify_daily
LEFT JOIN collapse_daily USING (site_no, item_no, sale_day)
WINDOW series AS (PARTITION BY site_no, item_no)
