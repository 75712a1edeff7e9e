SELECT CAST(year(date) AS INTEGER) AS year, COUNT(*) AS rows,
  CAST(COALESCE(SUM(revenue), 0) AS BIGINT) AS revenue
FROM daily_revenue
WHERE date IS NOT NULL AND (date < DATE '2000-01-01' OR date > DATE '2030-12-31')
GROUP BY 1
