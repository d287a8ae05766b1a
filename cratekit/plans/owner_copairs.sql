-- Pairs of distinct owners on the same current order.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
), lst AS (
  SELECT *, coalesce(list_filter(list_transform(string_split(salesowners, ','), lambda x: trim(x, ' ' || chr(9))), lambda x: x <> ''), []) AS owners FROM cur
)
, p AS (SELECT DISTINCT order_id, unnest(owners) AS o FROM lst)
SELECT a.o AS owner_a, b.o AS owner_b, count(*) AS shared_orders FROM p a JOIN p b ON a.order_id = b.order_id AND a.o < b.o GROUP BY 1, 2
