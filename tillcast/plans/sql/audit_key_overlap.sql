-- The keys on both sides of a dataset.
SELECT *
FROM (
    SELECT dataset, site_no, item_no, start_date, end_date, count(*) AS train_rows
    FROM split_rows WHERE side = 'train' GROUP BY ALL
)
NATURAL JOIN (
    SELECT dataset, site_no, item_no, start_date, end_date, count(*) AS test_rows
    FROM split_rows WHERE side = 'test' GROUP BY ALL
)
