-- Non-null order ids per crate type and their share to one decimal.
WITH c AS (SELECT crate_type, count(order_id) AS order_count FROM crate_orders GROUP BY ALL)
SELECT crate_type, order_count,
       CAST(round(CAST(order_count AS DECIMAL(20,0)) * 100 / sum(order_count) OVER (), 1) AS DOUBLE) AS share_pct
FROM c
