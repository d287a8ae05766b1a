-- Typed orders: exact dd.MM.yy dates in 20yy, first contact of a valid JSON array.
WITH s1 AS (
  SELECT *, trim(contact_data, '"') AS s FROM crate_orders
), s2 AS (
  SELECT *, CASE WHEN starts_with(s, '[') THEN s ELSE '[' || s END AS opened FROM s1
), s3 AS (
  SELECT *, CASE WHEN suffix(opened, ']') THEN opened ELSE opened || ']' END AS closed FROM s2
), s4 AS (
  SELECT *, CASE WHEN contact_data IS NULL THEN '[]'
                 WHEN starts_with(contact_data, '"') THEN replace(closed, '""', '"')
                 ELSE closed END AS cj FROM s3
), p AS (
  SELECT *, CASE WHEN json_valid(cj) AND json_type(cj::JSON) = 'ARRAY' THEN cj::JSON END AS j FROM s4
)
SELECT order_id,
       CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date,
       company_id, company_name, crate_type,
       CASE WHEN json_type(j -> '$[0]') = 'OBJECT' THEN json_extract_string(j, '$[0].contact_name') END AS contact_name,
       CASE WHEN json_type(j -> '$[0]') = 'OBJECT' THEN json_extract_string(j, '$[0].contact_surname') END AS contact_surname,
       CASE WHEN json_type(j -> '$[0]') = 'OBJECT' THEN json_extract_string(j, '$[0].city') END AS city,
       CASE WHEN json_type(j -> '$[0]') = 'OBJECT' THEN json_extract_string(j, '$[0].cp') END AS cp,
       CAST(json_array_length(j) AS INTEGER) AS contact_count,
       salesowners, source_file, line_no
FROM p
