-- Latest event per order from loads and changes; a winning delete removes the order.
WITH ev AS (
  SELECT order_id, date, company_id, company_name, crate_type, contact_data, salesowners,
         loaded_at AS version_at, 0 AS is_change, NULL::BIGINT AS change_id, source_file, line_no, false AS is_delete
  FROM crate_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, date, company_id, company_name, crate_type, contact_data, salesowners,
         changed_at, 1, change_id, NULL, NULL, op = 'delete' FROM order_changes
), w AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY version_at DESC, is_change DESC, change_id DESC NULLS LAST, source_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1
)
SELECT order_id, date, company_id, company_name, crate_type, contact_data, salesowners, version_at, change_id FROM w WHERE NOT is_delete
