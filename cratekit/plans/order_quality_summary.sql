-- Count of rows failing each check, exact repeats, re-sent orders and the total.
WITH s1 AS (SELECT *, trim(contact_data, '"') AS s FROM crate_orders),
s2 AS (SELECT *, CASE WHEN starts_with(s, '[') THEN s ELSE '[' || s END AS opened FROM s1),
s3 AS (SELECT *, CASE WHEN suffix(opened, ']') THEN opened ELSE opened || ']' END AS closed FROM s2),
s4 AS (SELECT *, CASE WHEN contact_data IS NULL THEN '[]' WHEN starts_with(contact_data, '"') THEN replace(closed, '""', '"') ELSE closed END AS cj FROM s3),
f AS (
  SELECT order_id IS NULL AS missing_id,
         (CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
               THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END) IS NULL AS bad_date,
         coalesce(crate_type NOT IN ('Plastic', 'Wood', 'Metal'), true) AS bad_crate,
         contact_data IS NOT NULL AND NOT (CASE WHEN json_valid(cj) THEN json_type(cj::JSON) = 'ARRAY' ELSE false END) AS bad_contacts,
         salesowners IS NULL OR trim(salesowners, ' ' || chr(9)) = '' AS no_owner
  FROM s4
)
SELECT 'missing_id' AS "check", count_if(missing_id) AS row_count FROM f
UNION ALL SELECT 'bad_date', count_if(bad_date) FROM f
UNION ALL SELECT 'bad_crate', count_if(bad_crate) FROM f
UNION ALL SELECT 'bad_contacts', count_if(bad_contacts) FROM f
UNION ALL SELECT 'no_owner', count_if(no_owner) FROM f
UNION ALL SELECT 'total', count(*) FROM f
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM crate_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crate_orders))
UNION ALL SELECT 'resent', (SELECT count(order_id) - count(DISTINCT order_id) FROM crate_orders)
