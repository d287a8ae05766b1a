-- Latest load per non-null order id; ties by larger source_file, then line_no.
SELECT order_id, date, company_id, company_name, crate_type, contact_data, salesowners, source_file, line_no, loaded_at
FROM crate_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
