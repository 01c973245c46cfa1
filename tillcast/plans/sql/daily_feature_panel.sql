-- The daily panel with cleaned attributes and every generated feature.
-- uses: clean_lines, canonical_names, rolling_features, days_since_last_sale
-- uses: holiday_features, calendar_features, promo_flag
WITH own_values AS (
    SELECT site_no, item_no, sale_day, arg_min(COLUMNS('_name$|^price_list$|_percentage$'), line_no)
    FROM (
        SELECT clean_lines.* REPLACE (names.site_name AS site_name, names.item_name AS item_name)
        FROM clean_lines
        JOIN canonical_names AS names USING (line_no)
    )
    GROUP BY site_no, item_no, sale_day
), attributes AS (
    SELECT site_no, item_no, sale_day, quantity,
        coalesce(
            last_value(COLUMNS('_name$|^price_list$|_percentage$') IGNORE NULLS) OVER (series ORDER BY sale_day),
            last_value(COLUMNS('_name$|^price_list$|_percentage$') IGNORE NULLS) OVER (series ORDER BY sale_day DESC)
        )
    FROM densify_daily
    LEFT JOIN own_values USING (site_no, item_no, sale_day)
    WINDOW series AS (PARTITION BY site_no, item_no)
)
SELECT * EXCLUDE (q3)
FROM attributes
NATURAL JOIN lag_features
NATURAL JOIN rolling_features
NATURAL JOIN days_since_last_sale
NATURAL JOIN holiday_features
NATURAL JOIN calendar_features
NATURAL JOIN promo_flag
