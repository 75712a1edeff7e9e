SELECT row_number() OVER (ORDER BY title) AS title_key, title, COUNT(*) AS rows
FROM daily_revenue WHERE title IS NOT NULL GROUP BY title
