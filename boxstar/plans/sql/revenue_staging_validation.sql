SELECT id, date, title, revenue, theaters, distributor, received_at,
  list_filter([
    CASE WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_id' END,
    CASE WHEN date IS NULL THEN 'null_date' END,
    CASE WHEN date < DATE '2000-01-01' OR date > DATE '2030-12-31' THEN 'outside_calendar' END,
    CASE WHEN title IS NULL THEN 'null_title' END,
    CASE WHEN revenue IS NULL THEN 'null_revenue' END,
    CASE WHEN distributor IS NULL THEN 'null_distributor' END], lambda x: x IS NOT NULL) AS reasons
FROM daily_revenue
WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') OR date IS NULL
   OR date < DATE '2000-01-01' OR date > DATE '2030-12-31'
   OR title IS NULL OR revenue IS NULL OR distributor IS NULL
