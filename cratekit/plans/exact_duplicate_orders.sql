-- Groups of rows equal in all ten columns with more than one row.
SELECT source_file, line_no, order_id, count(*) AS copies FROM crate_orders GROUP BY ALL HAVING count(*) > 1
