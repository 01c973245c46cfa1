-- Shipped units per supplier and period.
WITH shipped AS (
    SELECT l_suppkey, l_shipdate::DATE AS ship_day, sum(l_quantity) FILTER (NOT isnan(l_quantity)) AS units
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
    GROUP BY ALL
), every_day AS (
    SELECT l_suppkey, min(ship_day) + unnest(range(max(ship_day) - min(ship_day) + 1))::INT AS ship_day
    FROM shipped
    GROUP BY l_suppkey
), panel AS (
    SELECT l_suppkey, ship_day - ((ship_day - min(ship_day) OVER ()) % 14)::INT AS start_date, units,
        coalesce(lag(units) OVER series, 0) AS lag_1,
        coalesce(sum(units) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS rolling_sum_7
    FROM every_day
    LEFT JOIN shipped USING (l_suppkey, ship_day)
    WINDOW series AS (PARTITION BY l_suppkey ORDER BY ship_day)
)
SELECT l_suppkey, start_date, start_date + 13 AS end_date, coalesce(sum(units), 0) AS quantity,
    avg(lag_1) AS lag_1, avg(rolling_sum_7) AS rolling_sum_7
FROM panel
GROUP BY l_suppkey, start_date
