-- One row per series and day with lines.
-- uses: usable_lines
SELECT site_no, item_no, sale_day, coalesce(sum(quantity), 0) AS quantity,
    arg_min(COLUMNS('^(site|item|vendor)_name$|^price_list$|_percentage$'), line_no)
FROM usable_lines
GROUP BY site_no, item_no, sale_day
