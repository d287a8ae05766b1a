-- Next month's plastic orders per trimmed owner: least-squares trend over all months since the owner's first.
WITH p AS (
  SELECT order_id, date, trim(unnest(string_split(salesowners, ',')), ' ') AS salesowner FROM crate_orders
  WHERE crate_type = 'Plastic' AND salesowners IS NOT NULL
), d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS od FROM p
), monthly AS (
  SELECT salesowner, year(od) * 12 + month(od) AS m, count(order_id) AS y
  FROM d WHERE salesowner <> '' AND od IS NOT NULL GROUP BY 1, 2
), per_owner AS (
  SELECT salesowner, min(m) AS first_m, (SELECT max(m) FROM monthly) AS last_m FROM monthly GROUP BY 1
), grid AS (
  SELECT salesowner, last_m, unnest(range(first_m, last_m + 1)) AS m FROM per_owner
), points AS (
  SELECT g.salesowner, g.last_m, CAST(g.m - g.last_m AS DOUBLE) AS x, CAST(coalesce(mo.y, 0) AS DOUBLE) AS y
  FROM grid g LEFT JOIN monthly mo ON g.salesowner = mo.salesowner AND g.m = mo.m
), fit AS (
  SELECT salesowner, last_m, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx,
         avg(y) FILTER (x > -12) AS recent_mean FROM points GROUP BY 1, 2
), line AS (
  SELECT *, CASE WHEN n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) ELSE 0.0 END AS slope FROM fit
)
SELECT salesowner,
       printf('%04d-%02d', (last_m + 1 - 1) // 12, (last_m + 1 - 1) % 12 + 1) AS forecast_month,
       CAST(n AS INTEGER) AS history_months,
       recent_mean,
       greatest((sy - slope * sx) / n + slope, 0.0) AS forecast_orders
FROM line
