-- Lines with parsed dates and discounts as fractions.
-- uses: dated_lines
SELECT line_no, site_no, item_no, sale_day, quantity, site_name, item_name, vendor_name, price_list,
    CASE WHEN periodic_disc_percentage = '' THEN 0
        ELSE try_cast(regexp_extract(periodic_disc_percentage, '^ *(-?[0-9]+([.][0-9]+)?) *%*$', 1) AS DOUBLE) / 100
        END AS periodic_disc_percentage,
    CASE WHEN periodic_disc_cc_percentage = '' THEN 0
        ELSE try_cast(regexp_extract(periodic_disc_cc_percentage, '^ *(-?[0-9]+([.][0-9]+)?) *%*$', 1) AS DOUBLE) / 100
        END AS periodic_disc_cc_percentage,
    discount_tambahan_percentage / 100 AS discount_tambahan_percentage
FROM dated_lines
