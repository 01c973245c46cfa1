-- Every level but the first of each text feature, numbered.
SELECT column_name, level, row_number() OVER (ORDER BY column_no, level) - 1 AS position
FROM (
    SELECT DISTINCT unnest(['site_name', 'item_name', 'vendor_name', 'holiday_name']) AS column_name,
        unnest([site_name, item_name, vendor_name, holiday_name]) AS level, unnest(range(4)) AS column_no
    FROM period_rows
) AS levels
WHERE level > (
    SELECT [min(site_name), min(item_name), min(vendor_name), min(holiday_name)] FROM period_rows
)[column_no + 1]
