SELECT id, date, title, revenue, theaters, distributor, received_at, COUNT(*) AS copies
FROM daily_revenue GROUP BY ALL HAVING COUNT(*) > 1
