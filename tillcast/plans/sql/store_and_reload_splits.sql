-- Period rows as they come back from CSV.
SELECT * REPLACE (
        nullif(site_name, '') AS site_name,
        nullif(item_name, '') AS item_name,
        nullif(vendor_name, '') AS vendor_name,
        nullif(holiday_name, '') AS holiday_name
    ),
    if(year(end_date) = 2025, 'test', 'train') AS side
FROM period_rows
