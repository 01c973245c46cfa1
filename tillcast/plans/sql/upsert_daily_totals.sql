-- Daily totals, and which of two loads had lines for each.
-- uses: usable_lines
SELECT site_no, item_no, sale_day, coalesce(sum(quantity), 0) AS quantity, count(*) AS line_count,
    CASE WHEN max(loaded_at) < TIMESTAMP '2025-07-01 15:00:00' THEN 'kept'
        WHEN min(loaded_at) >= TIMESTAMP '2025-07-01 15:00:00' THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM usable_lines
GROUP BY site_no, item_no, sale_day
