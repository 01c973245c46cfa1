-- The history features of each series' last day.
-- uses: rolling_features, days_since_last_sale
SELECT *
FROM lag_features
NATURAL JOIN rolling_features
NATURAL JOIN days_since_last_sale
QUALIFY sale_day = max(sale_day) OVER (PARTITION BY site_no, item_no)
