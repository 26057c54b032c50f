-- The ids each region's people can use in an import file.
WITH region AS (SELECT DISTINCT id FROM orgs WHERE org_type = 'region'), place AS (
  SELECT id AS region_id, id AS org_id FROM region UNION SELECT o.parent_id, o.id FROM orgs o JOIN region r ON r.id = o.parent_id
)
SELECT o.parent_id AS region_id, 'org_id' AS column_name, o.id, o.name FROM orgs o JOIN region r ON r.id = o.parent_id
UNION ALL SELECT p.region_id, 'location_id', l.id, l.name FROM locations l JOIN place p USING (org_id)
UNION ALL SELECT p.region_id, 'series_id', s.id, s.name FROM series s JOIN place p USING (org_id)
UNION ALL SELECT u.home_region_id, 'user_id', u.id, u.nickname FROM users u JOIN region r ON r.id = u.home_region_id
