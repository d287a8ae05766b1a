-- Per UTC load month, rows loaded more than 30 days after their order date.
WITH d AS (
  SELECT loaded_at, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS od
  FROM crate_orders
), l AS (SELECT strftime(CAST(loaded_at AS DATE), '%Y-%m') AS load_month, CAST(loaded_at AS DATE) - od AS lag FROM d WHERE od IS NOT NULL)
SELECT load_month, count_if(lag > 30) AS late_rows, count(*) AS total_rows, CAST(max(lag) FILTER (WHERE lag > 30) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1 HAVING count_if(lag > 30) > 0
