-- The five largest rolling sums; ties by owner, then month with null first.
WITH p AS (
  SELECT order_id, date, unnest(string_split(salesowners, ',')) AS salesowner FROM crate_orders
  WHERE crate_type = 'Plastic' AND salesowners IS NOT NULL
), d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS od FROM p
), m AS (
  SELECT salesowner, strftime(od, '%Y-%m') AS year_month, count(order_id) AS monthly_order_count FROM d GROUP BY ALL
), r AS (
  SELECT *, CAST(sum(monthly_order_count) OVER (PARTITION BY salesowner ORDER BY year_month ASC NULLS FIRST
                                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3_months_sales
  FROM m
)
SELECT * FROM r ORDER BY rolling_3_months_sales DESC, salesowner COLLATE "binary" ASC, year_month ASC NULLS FIRST LIMIT 5
