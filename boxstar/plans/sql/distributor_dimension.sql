SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS distribution_id, name
FROM (SELECT DISTINCT distributor AS name FROM daily_revenue WHERE distributor IS NOT NULL)
