SELECT normalized, list_sort(list(distributor)) AS variants, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT distributor, lower(regexp_replace(distributor, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g')) AS normalized,
             COUNT(*) AS n
      FROM daily_revenue WHERE distributor IS NOT NULL GROUP BY distributor)
GROUP BY normalized HAVING COUNT(*) > 1
