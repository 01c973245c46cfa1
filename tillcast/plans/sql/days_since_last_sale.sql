-- The length of the current run of days without positive sales.
-- uses: densify_daily
SELECT site_no, item_no, sale_day, quantity,
    (count(*) FILTER (quantity <= 0) OVER (PARTITION BY site_no, item_no, sales_so_far ORDER BY sale_day))::INT
        AS days_since_last_sale
FROM (
    SELECT *, count(*) FILTER (quantity > 0) OVER (PARTITION BY site_no, item_no ORDER BY sale_day) AS sales_so_far
    FROM densify_daily
)
