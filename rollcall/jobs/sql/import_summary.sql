-- Nine figures per posts file over distinct records, gates ignored.
WITH d AS (
  SELECT DISTINCT source_file, row_no,
    coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id,
    coalesce(series_id, '') AS series_id, coalesce(start_date, '') AS start_date,
    coalesce(start_time, '') AS start_time,
    regexp_replace(coalesce(name, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sname,
    regexp_replace(coalesce(description, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS description,
    coalesce(backblast, '') AS backblast, coalesce(user_id, '') AS user_id, coalesce(post_type, '') AS post_type
  FROM posts
), k AS (
  SELECT *, CASE WHEN sname = '' THEN 'Imported Event' ELSE sname END AS name FROM d
)
SELECT source_file, count(*) AS rows,
  count(DISTINCT (org_id, location_id, series_id, start_date, start_time, name, description, backblast)) AS events,
  count(DISTINCT (org_id, location_id, series_id, start_date, start_time, name, description, backblast, user_id)) AS attendance_records,
  count(*) FILTER (WHERE post_type = 'Q') AS q_rows,
  count(*) FILTER (WHERE post_type = 'Co-Q') AS coq_rows,
  count(DISTINCT org_id) AS orgs, count(DISTINCT location_id) AS locations,
  min(start_date) FILTER (WHERE start_date <> '') AS first_date,
  max(start_date) FILTER (WHERE start_date <> '') AS last_date
FROM k GROUP BY source_file
