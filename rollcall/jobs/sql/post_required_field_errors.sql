-- First missing required column (org, location, date, user) of each record.
WITH d AS (
  SELECT DISTINCT source_file, row_no, coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id,
    coalesce(start_date, '') AS start_date, coalesce(user_id, '') AS user_id
  FROM posts
), s AS (
  SELECT *,
    regexp_replace(org_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', '#N/A') AS m1,
    regexp_replace(location_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', '#N/A') AS m2,
    regexp_replace(start_date, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', '#N/A') AS m3,
    regexp_replace(user_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', '#N/A') AS m4
  FROM d
)
SELECT source_file, row_no,
  CASE WHEN m1 THEN 'org_id' WHEN m2 THEN 'location_id' WHEN m3 THEN 'start_date' ELSE 'user_id' END AS column_name,
  CASE WHEN m1 THEN org_id WHEN m2 THEN location_id WHEN m3 THEN start_date ELSE user_id END AS value
FROM s WHERE m1 OR m2 OR m3 OR m4
