-- Rows the attendance import would insert per table.
WITH d AS (
  SELECT DISTINCT source_file, row_no,
    coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id,
    coalesce(series_id, '') AS series_id, coalesce(start_date, '') AS start_date,
    coalesce(start_time, '') AS start_time, coalesce(name, '') AS raw_name,
    coalesce(description, '') AS raw_description, coalesce(backblast, '') AS backblast,
    coalesce(user_id, '') AS user_id, coalesce(post_type, '') AS post_type
  FROM posts
), k AS (
  SELECT *,
    CASE WHEN regexp_replace(raw_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'Imported Event' ELSE regexp_replace(raw_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS name,
    regexp_replace(raw_description, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS description,
    regexp_replace(org_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_org, regexp_replace(location_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_loc, regexp_replace(series_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_ser,
    regexp_replace(start_date, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_date, regexp_replace(user_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_user
  FROM d
), flags AS (
  SELECT *,
    s_org IN ('', '#N/A') OR s_loc IN ('', '#N/A') OR s_date IN ('', '#N/A') OR s_user IN ('', '#N/A') AS f_required,
    (s_org <> '' AND NOT (regexp_full_match(s_org, '[0-9]+') AND TRY_CAST(s_org AS BIGINT) IS NOT NULL))
    OR (s_loc <> '' AND NOT (regexp_full_match(s_loc, '[0-9]+') AND TRY_CAST(s_loc AS BIGINT) IS NOT NULL))
    OR (s_user <> '' AND NOT (regexp_full_match(s_user, '[0-9]+') AND TRY_CAST(s_user AS BIGINT) IS NOT NULL))
    OR (series_id <> '' AND NOT (regexp_full_match(s_ser, '[0-9]+') AND TRY_CAST(s_ser AS BIGINT) IS NOT NULL))
    OR (s_date <> '' AND NOT (regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(s_date, '%Y-%m-%d') IS NOT NULL)) AS f_malformed
  FROM k
), malformed_cells AS (
  SELECT source_file, row_no FROM k WHERE s_org <> '' AND NOT (regexp_full_match(s_org, '[0-9]+') AND TRY_CAST(s_org AS BIGINT) IS NOT NULL)
  UNION ALL SELECT source_file, row_no FROM k WHERE s_loc <> '' AND NOT (regexp_full_match(s_loc, '[0-9]+') AND TRY_CAST(s_loc AS BIGINT) IS NOT NULL)
  UNION ALL SELECT source_file, row_no FROM k WHERE s_user <> '' AND NOT (regexp_full_match(s_user, '[0-9]+') AND TRY_CAST(s_user AS BIGINT) IS NOT NULL)
  UNION ALL SELECT source_file, row_no FROM k WHERE series_id <> '' AND NOT (regexp_full_match(s_ser, '[0-9]+') AND TRY_CAST(s_ser AS BIGINT) IS NOT NULL)
  UNION ALL SELECT source_file, row_no FROM k WHERE s_date <> '' AND NOT (regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(s_date, '%Y-%m-%d') IS NOT NULL)
), cells AS (
  SELECT source_file, row_no, 'org_id' AS column_name, s_org AS v FROM k
  UNION ALL SELECT source_file, row_no, 'location_id', s_loc FROM k
  UNION ALL SELECT source_file, row_no, 'series_id', s_ser FROM k
  UNION ALL SELECT source_file, row_no, 'user_id', s_user FROM k
), ids AS (
  SELECT source_file, row_no, column_name, TRY_CAST(v AS BIGINT) AS id FROM cells
  WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
), missing AS (
  SELECT DISTINCT source_file, column_name, id FROM ids
  WHERE (column_name = 'org_id' AND id NOT IN (SELECT id FROM orgs))
     OR (column_name = 'location_id' AND id NOT IN (SELECT id FROM locations))
     OR (column_name = 'series_id' AND id NOT IN (SELECT id FROM series))
     OR (column_name = 'user_id' AND id NOT IN (SELECT id FROM users))
), dup AS (
  SELECT source_file, org_id, location_id, series_id, start_date, raw_name, user_id FROM k
  GROUP BY ALL HAVING count(*) > 1
), workouts AS (
  SELECT source_file, org_id, location_id, series_id, start_date, start_time, name, description, backblast,
    count(*) FILTER (WHERE post_type = 'Q') AS q
  FROM k GROUP BY ALL
), gate_counts AS (
  SELECT source_file, 0 AS o, 'required' AS gate, count(*) AS findings FROM flags WHERE f_required GROUP BY source_file
  UNION ALL SELECT source_file, 1, 'duplicate', count(*) FROM dup GROUP BY source_file
  UNION ALL SELECT source_file, 2, 'leader', count(*) FROM workouts WHERE q = 0 OR q >= 2 GROUP BY source_file
  UNION ALL SELECT source_file, 3, 'reference', count(*) FROM missing GROUP BY source_file
  UNION ALL SELECT source_file, 4, 'malformed', count(*) FROM malformed_cells GROUP BY source_file
), gates AS (
  SELECT source_file, arg_min(gate, o) AS gate, arg_min(findings, o) AS findings FROM gate_counts GROUP BY source_file
), loaded AS (
  SELECT * FROM k WHERE source_file NOT IN (SELECT source_file FROM gates)
)
SELECT 'event_instances' AS table_name, 'insert' AS action,
  (SELECT count(*) FROM (SELECT DISTINCT source_file, org_id, location_id, series_id, start_date, start_time, name, description, backblast FROM loaded)) AS row_count
UNION ALL SELECT 'attendance', 'insert', (SELECT count(*) FROM loaded)
UNION ALL SELECT 'attendance_types', 'insert', (SELECT count(*) FROM loaded WHERE post_type IN ('Q', 'Co-Q'))
