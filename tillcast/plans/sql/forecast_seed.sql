-- The state from which each test series' recursion starts.
SELECT site_no, item_no, list_concat(repeat([0::DOUBLE], 28), totals)[-28:] AS history,
    least(coalesce(len(totals), 0), 28)::INT AS known_periods, coalesce(last_idle, 0) AS idle
FROM (
    SELECT site_no, item_no,
        list(quantity ORDER BY start_date) FILTER (year(end_date) <> 2025) AS totals,
        arg_max(days_since_last_sale, start_date) FILTER (year(end_date) <> 2025) AS last_idle
    FROM period_rows
    GROUP BY site_no, item_no
    HAVING bool_or(year(end_date) = 2025)
)
