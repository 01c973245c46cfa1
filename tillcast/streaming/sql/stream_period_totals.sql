-- Totals of the periods with lines, on a fixed anchor.
-- uses: usable_lines
SELECT site_no, item_no, time_bucket(INTERVAL 14 DAY, sale_day, DATE '2023-01-09') AS start_date,
    start_date + 13 AS end_date, coalesce(sum(quantity), 0) AS quantity, count(*) AS line_count
FROM usable_lines
GROUP BY site_no, item_no, start_date
