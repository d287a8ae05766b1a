-- Quarters in which a company's leading main owner changed from its previous active quarter.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
), lst AS (
  SELECT *, coalesce(list_filter(list_transform(string_split(salesowners, ','), lambda x: trim(x, ' ' || chr(9))), lambda x: x <> ''), []) AS owners FROM cur
), mains AS (
  SELECT company_id, year(order_date) || '-Q' || quarter(order_date) AS quarter, owners[1] AS main_owner
  FROM lst WHERE company_id IS NOT NULL AND order_date IS NOT NULL AND len(owners) > 0
), per_owner AS (
  SELECT company_id, quarter, main_owner, count(*) AS n FROM mains GROUP BY ALL
), leaders AS (
  SELECT *, sum(n) OVER (PARTITION BY company_id, quarter) AS orders FROM per_owner
  QUALIFY row_number() OVER (PARTITION BY company_id, quarter ORDER BY n DESC, main_owner COLLATE "binary") = 1
), changes AS (
  SELECT company_id, quarter, lag(main_owner) OVER (PARTITION BY company_id ORDER BY quarter) AS previous_owner,
         main_owner AS new_owner, CAST(orders AS BIGINT) AS orders, n AS new_owner_orders
  FROM leaders
)
SELECT * FROM changes WHERE previous_owner IS NOT NULL AND previous_owner <> new_owner
