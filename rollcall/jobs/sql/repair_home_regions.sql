-- The region attended most, for each user without a valid home region.
WITH came AS (
  SELECT a.user_id, a.event_instance_id, i.org_id, i.start_date, bool_or(coalesce(list_contains(a.attendance_type_ids, 2), false)) AS led
  FROM attendance a JOIN event_instances i ON i.id = a.event_instance_id
  WHERE NOT a.is_planned AND a.user_id IS NOT NULL GROUP BY ALL
), region AS (SELECT DISTINCT id FROM orgs WHERE org_type = 'region'), placed AS (
  SELECT c.user_id, CASE WHEN c.org_id IN (FROM region) THEN c.org_id ELSE (SELECT min(parent_id) FROM orgs o WHERE o.id = c.org_id) END AS region_id FROM came c
), ranked AS (
  SELECT user_id, region_id, count(*) AS n, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, region_id) AS place
  FROM placed WHERE region_id IN (FROM region) GROUP BY user_id, region_id
)
SELECT u.id, u.home_region_id AS old_home_region_id, coalesce(r.region_id, u.home_region_id) AS home_region_id, coalesce(r.n, 0) AS workouts
FROM users u LEFT JOIN ranked r ON r.user_id = u.id AND r.place = 1
WHERE u.home_region_id IS NULL OR u.home_region_id NOT IN (FROM region)
