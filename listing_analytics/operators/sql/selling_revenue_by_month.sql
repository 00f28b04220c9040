-- Selling prices of priced sales by month of write_date, twelve months up to 2026-06.
WITH spine AS (SELECT strftime(DATE '2026-06-01' - INTERVAL (11 - i) MONTH, '%Y-%m') AS month FROM range(12) r(i)), lst AS (
  SELECT strftime(COALESCE(write_date, create_date), '%Y-%m') AS month, selling_price AS amount
  FROM property WHERE state = 'sold' AND selling_price > 0
)
SELECT s.month, COALESCE(sum(lst.amount), 0.0) AS revenue
FROM spine s LEFT JOIN lst ON lst.month = s.month GROUP BY s.month
