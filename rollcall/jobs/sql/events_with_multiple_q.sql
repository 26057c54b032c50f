-- Workouts with two or more records whose post_type is exactly 'Q'.
WITH d AS (
  SELECT DISTINCT source_file, row_no,
    coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id,
    coalesce(series_id, '') AS series_id, coalesce(start_date, '') AS start_date,
    coalesce(start_time, '') AS start_time,
    regexp_replace(coalesce(name, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sname,
    regexp_replace(coalesce(description, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS description,
    coalesce(backblast, '') AS backblast, coalesce(user_id, '') AS user_id, post_type
  FROM posts
), k AS (
  SELECT * EXCLUDE (sname), CASE WHEN sname = '' THEN 'Imported Event' ELSE sname END AS name FROM d
)
SELECT source_file, org_id, location_id, series_id, start_date, start_time, name, description, backblast,
  count(*) FILTER (WHERE post_type = 'Q') AS q_count,
  list_sort(list({'row_no': row_no, 'user_id': user_id}) FILTER (WHERE post_type = 'Q')) AS leaders
FROM k GROUP BY source_file, org_id, location_id, series_id, start_date, start_time, name, description, backblast
HAVING count(*) FILTER (WHERE post_type = 'Q') >= 2
