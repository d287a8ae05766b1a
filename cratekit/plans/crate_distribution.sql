-- Rows per (company_name, crate_type) exactly as written.
SELECT company_name, crate_type, count(*) AS order_count FROM crate_orders GROUP BY ALL
