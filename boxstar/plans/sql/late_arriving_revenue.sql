SELECT date_trunc('month', date)::DATE AS month, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE (CAST(received_at AS DATE) - date) > 7) AS late_rows,
  CAST(MAX(CAST(received_at AS DATE) - date) AS INTEGER) AS max_lag_days
FROM daily_revenue WHERE date IS NOT NULL GROUP BY 1
