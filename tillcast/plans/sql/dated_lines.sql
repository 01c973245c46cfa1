-- Every sales line with its day, which is null unless the date is written exactly as it would be printed.
SELECT *,
    CASE WHEN sale_date IN (strftime(sold_at, '%Y-%m-%d'), strftime(sold_at, '%Y-%m-%d %H:%M:%S'))
        THEN sold_at::DATE END AS sale_day
FROM (SELECT *, try_strptime(sale_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS sold_at FROM till_lines)
