WITH attended AS (
  SELECT DISTINCT a.user_id, date_trunc('month', i.start_date)::DATE AS month
  FROM attendance a JOIN event_instances i ON i.id = a.event_instance_id
  WHERE a.is_planned = false
), people AS (
  SELECT m.user_id, min(m.month) AS cohort_month, any_value(u.home_region_id) AS home_region_id
  FROM attended m LEFT JOIN users u ON u.id = m.user_id
  GROUP BY m.user_id
), sizes AS (
  SELECT home_region_id, cohort_month, count(*) AS cohort_size FROM people GROUP BY ALL
), active AS (
  SELECT p.home_region_id, p.cohort_month, date_diff('month', p.cohort_month, m.month) AS months_later, count(*) AS participants
  FROM attended m JOIN people p USING (user_id)
  GROUP BY ALL
)
SELECT a.home_region_id, a.cohort_month, a.months_later::INT AS months_later, a.participants, s.cohort_size
FROM active a JOIN sizes s ON s.cohort_month = a.cohort_month AND s.home_region_id IS NOT DISTINCT FROM a.home_region_id
