-- Lines, plastic lines and distinct orders loaded per UTC hour.
SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS line_count,
       count_if(coalesce(crate_type = 'Plastic', false)) AS plastic_count, count(DISTINCT order_id) AS orders
FROM crate_orders GROUP BY 1
