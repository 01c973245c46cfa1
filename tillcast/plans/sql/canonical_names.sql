-- Every line with the most frequent names of its codes.
SELECT line_no, site_no, site.name AS site_name, item_no, item.name AS item_name, vendor_no, vendor.name AS vendor_name
FROM till_lines
LEFT JOIN (
    SELECT site_no, first(site_name ORDER BY uses DESC, site_name) AS name
    FROM (SELECT site_no, site_name, count(*) AS uses FROM till_lines WHERE site_name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
) AS site USING (site_no)
LEFT JOIN (
    SELECT item_no, first(item_name ORDER BY uses DESC, item_name) AS name
    FROM (SELECT item_no, item_name, count(*) AS uses FROM till_lines WHERE item_name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
) AS item USING (item_no)
LEFT JOIN (
    SELECT vendor_no, first(vendor_name ORDER BY uses DESC, vendor_name) AS name
    FROM (SELECT vendor_no, vendor_name, count(*) AS uses FROM till_lines WHERE vendor_name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
) AS vendor USING (vendor_no)
