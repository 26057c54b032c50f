-- Workouts of import files and stored instances at the same site and date that share people.
WITH r AS (
  SELECT DISTINCT 'posts' AS table_name, source_file, row_no, coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id, coalesce(series_id, '') AS series_id,
    coalesce(start_date, '') AS start_date, coalesce(start_time, '') AS start_time, coalesce(nullif(regexp_replace(coalesce(name, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Imported Event') AS name,
    regexp_replace(coalesce(description, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS description, coalesce(backblast, '') AS backblast, regexp_replace(coalesce(user_id, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS person FROM posts
  UNION ALL SELECT DISTINCT 'sheet_posts' AS table_name, source_file, row_no, coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id, coalesce(series_id, '') AS series_id,
    coalesce(start_date, '') AS start_date, coalesce(start_time, '') AS start_time, coalesce(nullif(regexp_replace(coalesce(name, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Imported Event') AS name,
    regexp_replace(coalesce(description, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS description, coalesce(backblast, '') AS backblast, regexp_replace(coalesce(user_id, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS person FROM sheet_posts
), n AS (
  SELECT *, min(row_no) OVER w AS first_row_no, regexp_replace(coalesce(org_id, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS org, regexp_replace(coalesce(start_date, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS day,
    CASE WHEN regexp_full_match(person, '[0-9]+') THEN TRY_CAST(person AS BIGINT) END AS user_id
  FROM r WINDOW w AS (PARTITION BY table_name, source_file, org_id, location_id, series_id, start_date, start_time, name, description, backblast)
), people AS (
  SELECT DISTINCT table_name, source_file, first_row_no, user_id, TRY_CAST(org AS BIGINT) AS org_id, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS start_date
  FROM n WHERE regexp_full_match(org, '[0-9]+') AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND user_id IS NOT NULL
), file_size AS (SELECT table_name, source_file, first_row_no, count(*) AS file_people FROM people GROUP BY ALL), came AS (
  SELECT a.user_id, a.event_instance_id, i.org_id, i.start_date, bool_or(coalesce(list_contains(a.attendance_type_ids, 2), false)) AS led
  FROM attendance a JOIN event_instances i ON i.id = a.event_instance_id
  WHERE NOT a.is_planned AND a.user_id IS NOT NULL GROUP BY ALL
),
stored_size AS (SELECT event_instance_id, count(*) AS stored_people FROM came GROUP BY ALL)
SELECT table_name, source_file, first_row_no, event_instance_id, file_people, stored_people, count(*) AS shared
FROM people JOIN came USING (org_id, start_date, user_id) JOIN file_size USING (table_name, source_file, first_row_no) JOIN stored_size USING (event_instance_id)
GROUP BY ALL
