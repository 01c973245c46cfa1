-- Every day of every series with its quantity.
-- uses: series_spans
SELECT site_no, item_no, sale_day, coalesce(sold.quantity, 0) AS quantity, sold.quantity IS NULL AS is_filled
FROM (SELECT site_no, item_no, first_day + unnest(range(span_days))::INT AS sale_day FROM series_spans)
LEFT JOIN collapse_daily AS sold USING (site_no, item_no, sale_day)
