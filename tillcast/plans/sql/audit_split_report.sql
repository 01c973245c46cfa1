-- Each dataset's findings and verdict.
-- uses: audit_key_overlap, audit_duplicate_rows, audit_time_separation, audit_series_order, audit_feature_drift
SELECT *,
    CASE WHEN key_overlaps > 0 THEN 'critical'
        WHEN duplicate_rows > 0 OR time_violations > 0 OR series_violations > 0 THEN 'failed'
        ELSE 'passed' END AS verdict
FROM (
    SELECT dataset,
        (SELECT count(*) FROM split_rows WHERE dataset = own.dataset AND side = 'train') AS train_rows,
        (SELECT count(*) FROM split_rows WHERE dataset = own.dataset AND side = 'test') AS test_rows,
        CASE WHEN check_status <> 'skipped'
            THEN (SELECT count(*) FROM audit_key_overlap WHERE dataset = own.dataset) END AS key_overlaps,
        (SELECT count(*) FROM audit_duplicate_rows WHERE dataset = own.dataset) AS duplicate_rows,
        overlapping_rows AS time_violations,
        CASE WHEN check_status <> 'skipped'
            THEN (SELECT count(*) FROM audit_series_order WHERE dataset = own.dataset AND out_of_order)
            END AS series_violations,
        (SELECT count(*) FROM audit_feature_drift WHERE dataset = own.dataset AND drifted) AS drifted_features
    FROM audit_time_separation AS own
)
