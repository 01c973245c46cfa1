-- Every period row's score under the saved trees.
WITH RECURSIVE cells AS (
    UNPIVOT (
        SELECT site_no, item_no, start_date, COLUMNS(lambda c: NOT regexp_matches(c, '_no$|_name$|_date$'))::DOUBLE
        FROM period_rows
    ) ON COLUMNS(* EXCLUDE (site_no, item_no, start_date)) INTO NAME feature VALUE value
), visits AS (
    SELECT site_no, item_no, start_date, unnest((SELECT list(node_id) FROM tree_nodes WHERE node_depth = 0)) AS node_id
    FROM period_rows
    UNION ALL
    SELECT site_no, item_no, start_date, if(coalesce(value < threshold, missing_left), left_id, right_id)
    FROM visits
    JOIN tree_nodes USING (node_id)
    LEFT JOIN cells USING (site_no, item_no, start_date, feature)
    WHERE NOT is_leaf
)
SELECT site_no, item_no, start_date, end_date, quantity AS actual_quantity, sum(leaf_value) AS predicted_quantity
FROM visits
JOIN tree_nodes USING (node_id)
JOIN period_rows USING (site_no, item_no, start_date)
WHERE is_leaf
GROUP BY ALL
