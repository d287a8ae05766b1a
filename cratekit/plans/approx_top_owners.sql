-- Owners named on at least one percent of owner mentions on current orders, with their counts.
WITH cur AS (
  SELECT * FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
), lst AS (
  SELECT coalesce(list_filter(list_transform(string_split(salesowners, ','), lambda x: trim(x, ' ' || chr(9))), lambda x: x <> ''), []) AS owners
  FROM cur
), m AS (
  SELECT unnest(owners) AS salesowner FROM lst
), c AS (
  SELECT salesowner, count(*) AS n FROM m GROUP BY 1
)
SELECT salesowner, CAST(n AS DOUBLE) AS approx_count FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
