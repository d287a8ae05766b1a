-- Days since each company's last order against its median gap between order days, as of 2026-07-01.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
, days AS (
  SELECT DISTINCT company_id, order_date FROM cur WHERE company_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
  SELECT company_id, order_date - lag(order_date) OVER (PARTITION BY company_id ORDER BY order_date) AS gap FROM days
), typical AS (
  SELECT company_id, median(gap) AS typical_gap_days FROM gaps WHERE gap IS NOT NULL GROUP BY 1
), last AS (
  SELECT company_id, max(order_date) AS last_order, count(*) AS order_days FROM days GROUP BY 1
)
SELECT l.company_id, l.last_order, l.order_days, CAST(t.typical_gap_days AS DOUBLE) AS typical_gap_days,
       CAST(DATE '2026-07-01' - l.last_order AS INTEGER) AS days_since,
       CASE WHEN t.typical_gap_days > 0 THEN (DATE '2026-07-01' - l.last_order) / t.typical_gap_days END AS risk
FROM last l JOIN typical t USING (company_id) WHERE l.order_days >= 3
