-- Ids in stored tables that point at no row of their parent table.
WITH refs AS (
  SELECT 'orgs' AS table_name, 'parent_id' AS column_name, parent_id AS id, 'orgs' AS parent FROM orgs
  UNION ALL SELECT 'locations', 'org_id', org_id, 'orgs' FROM locations
  UNION ALL SELECT 'users', 'home_region_id', home_region_id, 'orgs' FROM users
  UNION ALL SELECT 'series', 'org_id', org_id, 'orgs' FROM series
  UNION ALL SELECT 'event_instances', 'org_id', org_id, 'orgs' FROM event_instances
  UNION ALL SELECT 'user_grants', 'org_id', org_id, 'orgs' FROM user_grants
  UNION ALL SELECT 'series', 'location_id', location_id, 'locations' FROM series
  UNION ALL SELECT 'event_instances', 'location_id', location_id, 'locations' FROM event_instances
  UNION ALL SELECT 'event_instances', 'series_id', series_id, 'series' FROM event_instances
  UNION ALL SELECT 'attendance', 'event_instance_id', event_instance_id, 'event_instances' FROM attendance
  UNION ALL SELECT 'attendance', 'user_id', user_id, 'users' FROM attendance
  UNION ALL SELECT 'slack_users', 'user_id', user_id, 'users' FROM slack_users
  UNION ALL SELECT 'user_grants', 'user_id', user_id, 'users' FROM user_grants
  UNION ALL SELECT 'series', 'event_type_ids', unnest(list_distinct(event_type_ids)), 'event_types' FROM series
  UNION ALL SELECT 'event_instances', 'event_type_ids', unnest(list_distinct(event_type_ids)), 'event_types' FROM event_instances
), parents AS (
  SELECT 'orgs' AS parent, id FROM orgs UNION ALL SELECT 'locations', id FROM locations
  UNION ALL SELECT 'series', id FROM series UNION ALL SELECT 'event_instances', id FROM event_instances
  UNION ALL SELECT 'users', id FROM users UNION ALL SELECT 'event_types', id FROM event_types
)
SELECT r.table_name, r.column_name, r.id, count(*) AS rows
FROM refs r
WHERE r.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent = r.parent AND p.id = r.id)
GROUP BY ALL
