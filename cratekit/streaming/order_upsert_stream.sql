-- Final current-orders table of the streaming upsert: latest load per order id.
SELECT order_id, date, company_id, company_name, crate_type, contact_data, salesowners, loaded_at, source_file, line_no
FROM crate_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
