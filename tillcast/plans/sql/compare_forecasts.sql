-- Both kinds' errors over the periods that have both.
-- uses: forecast_errors
SELECT count(*) AS pair_count,
    sqrt(avg(one_step.miss ** 2)) AS rmse_standard, avg(abs(one_step.miss)) AS mae_standard,
    sqrt(avg(fed_back.miss ** 2)) AS rmse_recursive, avg(abs(fed_back.miss)) AS mae_recursive
FROM forecast_errors AS one_step
JOIN forecast_errors AS fed_back USING (site_no, item_no, start_date, end_date)
WHERE one_step.kind = 'normal' AND fed_back.kind = 'recursive'
