-- The eight-part workout key of each distinct posts record.
WITH d AS (
  SELECT DISTINCT source_file, row_no,
    coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id,
    coalesce(series_id, '') AS series_id, coalesce(start_date, '') AS start_date,
    coalesce(start_time, '') AS start_time,
    regexp_replace(coalesce(name, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sname,
    regexp_replace(coalesce(description, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS description,
    coalesce(backblast, '') AS backblast
  FROM posts
)
SELECT source_file, row_no, org_id, location_id, series_id, start_date, start_time,
  CASE WHEN sname = '' THEN 'Imported Event' ELSE sname END AS name, description, backblast
FROM d
