-- First and last date, totals and longest run of weeks per participant.
WITH came AS (
  SELECT a.user_id, a.event_instance_id, i.org_id, i.start_date, bool_or(coalesce(list_contains(a.attendance_type_ids, 2), false)) AS led
  FROM attendance a JOIN event_instances i ON i.id = a.event_instance_id
  WHERE NOT a.is_planned AND a.user_id IS NOT NULL GROUP BY ALL
), weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', start_date) AS DATE) AS week FROM came WHERE start_date IS NOT NULL
), starts AS (
  SELECT w.user_id, w.week FROM weeks w ANTI JOIN weeks b ON b.user_id = w.user_id AND b.week = w.week - 7
), ends AS (
  SELECT w.user_id, w.week FROM weeks w ANTI JOIN weeks a ON a.user_id = w.user_id AND a.week = w.week + 7
), runs AS (
  SELECT s.user_id, (min(e.week) - s.week) // 7 + 1 AS n FROM starts s JOIN ends e ON e.user_id = s.user_id AND e.week >= s.week GROUP BY s.user_id, s.week
), best AS (SELECT user_id, max(n) AS n FROM runs GROUP BY user_id)
SELECT c.user_id, min(start_date) AS first_date, max(start_date) AS last_date, count(DISTINCT event_instance_id) AS workouts,
  count(DISTINCT event_instance_id) FILTER (WHERE led) AS led, count(DISTINCT org_id) AS sites, coalesce(any_value(b.n), 0) AS longest_streak
FROM came c LEFT JOIN best b ON b.user_id = c.user_id GROUP BY c.user_id
