-- Referenced ids absent from their parent table.
WITH d AS (
  SELECT DISTINCT source_file, row_no, org_id, location_id, series_id, user_id FROM posts
), cells AS (
  SELECT source_file, row_no, 'org_id' AS column_name, org_id AS v FROM d
  UNION ALL SELECT source_file, row_no, 'location_id', location_id FROM d
  UNION ALL SELECT source_file, row_no, 'series_id', series_id FROM d
  UNION ALL SELECT source_file, row_no, 'user_id', user_id FROM d
), s AS (
  SELECT source_file, row_no, column_name, regexp_replace(coalesce(v, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v FROM cells
), r AS (
  SELECT DISTINCT source_file, column_name, TRY_CAST(v AS BIGINT) AS id
  FROM s WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
)
SELECT r.source_file, r.column_name, r.id,
  CASE r.column_name WHEN 'org_id' THEN 'orgs' WHEN 'location_id' THEN 'locations' WHEN 'series_id' THEN 'series' ELSE 'users' END AS parent_table
FROM r
WHERE (r.column_name = 'org_id' AND r.id NOT IN (SELECT id FROM orgs))
   OR (r.column_name = 'location_id' AND r.id NOT IN (SELECT id FROM locations))
   OR (r.column_name = 'series_id' AND r.id NOT IN (SELECT id FROM series))
   OR (r.column_name = 'user_id' AND r.id NOT IN (SELECT id FROM users))
