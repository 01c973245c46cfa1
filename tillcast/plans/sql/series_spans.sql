-- The first and last day of each series, and its days without lines.
-- uses: collapse_daily
SELECT site_no, item_no, min(sale_day) AS first_day, max(sale_day) AS last_day,
    (last_day - first_day + 1)::INT AS span_days, (span_days - count(*))::INT AS missing_days
FROM collapse_daily
GROUP BY site_no, item_no
