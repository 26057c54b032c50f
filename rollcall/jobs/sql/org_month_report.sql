-- Monthly figures of every org together with the orgs below it.
WITH RECURSIVE up AS (
  SELECT id, id AS above FROM orgs
  UNION SELECT up.id, o.parent_id FROM up JOIN orgs o ON o.id = up.above JOIN orgs p ON p.id = o.parent_id
), came AS (
  SELECT a.user_id, a.event_instance_id, i.org_id, i.start_date, bool_or(coalesce(list_contains(a.attendance_type_ids, 2), false)) AS led
  FROM attendance a JOIN event_instances i ON i.id = a.event_instance_id
  WHERE NOT a.is_planned AND a.user_id IS NOT NULL GROUP BY ALL
), held AS (
  SELECT coalesce(up.above, i.org_id) AS org_id, CAST(date_trunc('month', i.start_date) AS DATE) AS month, i.id, i.start_date
  FROM event_instances i LEFT JOIN up ON up.id = i.org_id WHERE i.org_id IS NOT NULL AND i.start_date IS NOT NULL
), debut AS (SELECT user_id, min(start_date) AS day FROM came GROUP BY user_id)
SELECT h.org_id, h.month, count(DISTINCT h.id) AS workouts, count(DISTINCT CASE WHEN c.user_id IS NOT NULL THEN (h.id, c.user_id) END) AS attendances,
  count(DISTINCT c.user_id) AS participants, count(DISTINCT c.user_id) FILTER (WHERE h.start_date = d.day) AS newcomers,
  count(DISTINCT c.user_id) FILTER (WHERE c.led) AS leaders
FROM held h LEFT JOIN came c ON c.event_instance_id = h.id LEFT JOIN debut d ON d.user_id = c.user_id GROUP BY h.org_id, h.month
