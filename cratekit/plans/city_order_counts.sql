-- Current orders per first-contact city.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
, s1 AS (SELECT *, trim(contact_data, '"') AS s FROM cur),
s2 AS (SELECT *, CASE WHEN starts_with(s, '[') THEN s ELSE '[' || s END AS opened FROM s1),
s3 AS (SELECT *, CASE WHEN suffix(opened, ']') THEN opened ELSE opened || ']' END AS closed FROM s2),
s4 AS (SELECT *, CASE WHEN contact_data IS NULL THEN '[]' WHEN starts_with(contact_data, '"') THEN replace(closed, '""', '"') ELSE closed END AS cj FROM s3),
p AS (SELECT *, CASE WHEN json_valid(cj) AND json_type(cj::JSON) = 'ARRAY' AND json_type(cj::JSON -> '$[0]') = 'OBJECT' THEN json_extract_string(cj::JSON, '$[0].city') END AS city FROM s4)
SELECT city, count(*) AS orders, count(DISTINCT company_id) AS companies FROM p GROUP BY city
