-- Contact cells repaired into JSON array text.
WITH s1 AS (
  SELECT order_id, source_file, line_no, contact_data AS raw, trim(contact_data, '"') AS s FROM crate_orders
), s2 AS (
  SELECT *, CASE WHEN starts_with(s, '[') THEN s ELSE '[' || s END AS opened FROM s1
), s3 AS (
  SELECT *, CASE WHEN suffix(opened, ']') THEN opened ELSE opened || ']' END AS closed FROM s2
)
SELECT order_id, source_file, line_no,
       CASE WHEN raw IS NULL THEN '[]'
            WHEN starts_with(raw, '"') THEN replace(closed, '""', '"')
            ELSE closed END AS contact_json
FROM s3
