-- First contact's "city, cp", each part defaulted separately.
WITH s1 AS (SELECT *, trim(contact_data, '"') AS s FROM crate_orders),
s2 AS (SELECT *, CASE WHEN starts_with(s, '[') THEN s ELSE '[' || s END AS opened FROM s1),
s3 AS (SELECT *, CASE WHEN suffix(opened, ']') THEN opened ELSE opened || ']' END AS closed FROM s2),
s4 AS (SELECT *, CASE WHEN contact_data IS NULL THEN '[]' WHEN starts_with(contact_data, '"') THEN replace(closed, '""', '"') ELSE closed END AS cj FROM s3),
p AS (SELECT *, CASE WHEN json_valid(cj) AND json_type(cj::JSON) = 'ARRAY' AND json_type(cj::JSON -> '$[0]') = 'OBJECT' THEN cj::JSON END AS j FROM s4)
SELECT order_id,
       coalesce(json_extract_string(j, '$[0].city'), 'Unknown') || ', ' || coalesce(json_extract_string(j, '$[0].cp'), 'UNK00') AS contact_address
FROM p
