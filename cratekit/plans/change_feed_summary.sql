-- Change feed per UTC month of change time: events by kind, orders, re-deliveries, unknown orders.
WITH c AS (SELECT *, strftime(CAST(changed_at AS DATE), '%Y-%m') AS change_month FROM order_changes),
counts AS (
  SELECT change_month, count(*) AS events, count_if(coalesce(op = 'upsert', false)) AS upserts,
         count_if(coalesce(op = 'delete', false)) AS deletes, count(DISTINCT order_id) AS orders
  FROM c GROUP BY 1
), repeats AS (
  SELECT change_month, sum(n - 1) AS redelivered FROM (
    SELECT change_month, count(*) AS n FROM c
    GROUP BY change_month, order_id, op, changed_at, date, company_id, company_name, crate_type, contact_data, salesowners
  ) GROUP BY 1
), unknown AS (
  SELECT change_month, count(*) AS unknown_orders FROM c
  WHERE order_id NOT IN (SELECT order_id FROM crate_orders WHERE order_id IS NOT NULL) GROUP BY 1
)
SELECT counts.change_month, events, upserts, deletes, orders,
       CAST(coalesce(redelivered, 0) AS BIGINT) AS redelivered, CAST(coalesce(unknown_orders, 0) AS BIGINT) AS unknown_orders
FROM counts LEFT JOIN repeats USING (change_month) LEFT JOIN unknown USING (change_month)
