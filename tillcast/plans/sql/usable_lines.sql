-- The lines with a store, an item and a valid date.
-- uses: dated_lines
SELECT * FROM dated_lines WHERE site_no IS NOT NULL AND item_no IS NOT NULL AND sale_day IS NOT NULL
