-- Daily totals with the first price and vendor.
-- uses: usable_lines
SELECT site_no, item_no, sale_day, coalesce(sum(quantity), 0) AS quantity, count(*) AS line_count,
    arg_min(price_list, line_no) AS price_list, arg_min(vendor_name, line_no) AS vendor_name
FROM usable_lines
GROUP BY site_no, item_no, sale_day
