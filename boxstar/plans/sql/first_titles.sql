SELECT CAST(row_number() OVER (ORDER BY first, title) AS INTEGER) AS position, title
FROM (SELECT title, MIN(received_at) AS first FROM daily_revenue WHERE title IS NOT NULL GROUP BY title)
ORDER BY first, title LIMIT 5
