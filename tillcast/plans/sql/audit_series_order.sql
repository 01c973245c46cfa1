-- The series on both sides of a dataset.
SELECT *, latest_train_end >= earliest_test_end AS out_of_order
FROM (
    SELECT dataset, site_no, item_no, max(end_date) AS latest_train_end
    FROM split_rows WHERE side = 'train' GROUP BY ALL
)
NATURAL JOIN (
    SELECT dataset, site_no, item_no, min(end_date) AS earliest_test_end
    FROM split_rows WHERE side = 'test' GROUP BY ALL
)
