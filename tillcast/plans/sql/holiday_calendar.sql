-- The holidays of the years with sales, named without their year.
-- uses: usable_lines
SELECT holiday_date, string_agg(name, '; ' ORDER BY name) AS holiday_name
FROM (
    SELECT DISTINCT holiday_date, regexp_replace(holiday_name, '(^| )[0-9]+$', '') AS name
    FROM holiday_dates
    WHERE holiday_name IS NOT NULL
        AND year(holiday_date) >= (SELECT year(min(sale_day)) FROM usable_lines)
        AND year(holiday_date) <= (SELECT year(max(sale_day)) FROM usable_lines)
)
GROUP BY holiday_date
