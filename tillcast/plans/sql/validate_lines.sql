-- Every missing code or date, invalid date and junk percentage.
-- uses: clean_lines
SELECT line_no, cell.name AS column_name, if(cell.raw IS NULL, 'missing', 'invalid') AS problem, cell.raw AS raw_value
FROM till_lines AS raw
JOIN clean_lines AS clean USING (line_no),
LATERAL (VALUES
    ('site_no', raw.site_no::VARCHAR, clean.site_no IS NULL, true),
    ('item_no', raw.item_no::VARCHAR, clean.item_no IS NULL, true),
    ('sale_date', raw.sale_date, clean.sale_day IS NULL, true),
    ('periodic_disc_percentage', raw.periodic_disc_percentage, clean.periodic_disc_percentage IS NULL, false),
    ('periodic_disc_cc_percentage', raw.periodic_disc_cc_percentage, clean.periodic_disc_cc_percentage IS NULL, false)
) AS cell(name, raw, is_lost, is_required)
WHERE cell.is_lost AND (cell.is_required OR cell.raw IS NOT NULL)
