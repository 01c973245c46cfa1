-- The train rows that reach into each dataset's test time.
SELECT dataset, earliest_test_start, max(end_date) FILTER (side = 'train') AS latest_train_end,
    CASE WHEN bool_or(side = 'test' AND site_no IS NOT NULL AND item_no IS NOT NULL)
        THEN count(*) FILTER (side = 'train' AND end_date >= earliest_test_start) END AS overlapping_rows,
    CASE WHEN overlapping_rows > 0 THEN 'fail' WHEN overlapping_rows = 0 THEN 'pass' ELSE 'skipped' END AS check_status
FROM (
    SELECT *, min(start_date) FILTER (side = 'test') OVER (PARTITION BY dataset) AS earliest_test_start FROM split_rows
)
GROUP BY dataset, earliest_test_start
