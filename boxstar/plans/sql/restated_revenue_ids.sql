SELECT lower(id) AS revenue_id,
  CAST(COUNT(DISTINCT (date, title, revenue, theaters, distributor)) AS INTEGER) AS versions,
  MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM daily_revenue WHERE regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
GROUP BY lower(id)
HAVING COUNT(DISTINCT (date, title, revenue, theaters, distributor)) > 1
