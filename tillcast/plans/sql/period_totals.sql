-- Units per period with two averaged features.
-- uses: rolling_features, period_days
SELECT site_no, item_no, start_date, end_date, count(*)::INT AS days_covered, sum(quantity) AS quantity,
    avg(lag_1) AS lag_1, avg(rolling_mean_28) AS rolling_mean_28
FROM lag_features
NATURAL JOIN rolling_features
JOIN period_days USING (sale_day)
GROUP BY ALL
