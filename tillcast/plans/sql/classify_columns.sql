-- The role and nulls of each column of the period table.
SELECT column_name,
    CASE WHEN column_name LIKE '%_date' THEN 'date'
        WHEN regexp_matches(column_name, '_no$|_name$|^is_holiday$|^is_payday_window$') THEN 'categorical'
        ELSE 'numerical' END AS column_role,
    null_rows
FROM (SELECT count(*) - count(COLUMNS(*)) FROM period_rows) UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
