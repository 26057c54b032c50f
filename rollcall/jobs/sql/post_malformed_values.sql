-- Cells that cannot become the stored type: non-integer ids, bad dates.
WITH d AS (
  SELECT DISTINCT source_file, row_no, coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id,
    coalesce(series_id, '') AS series_id, coalesce(start_date, '') AS start_date, coalesce(user_id, '') AS user_id
  FROM posts
), cells AS (
  SELECT source_file, row_no, 'org_id' AS column_name, org_id AS value FROM d
  UNION ALL SELECT source_file, row_no, 'location_id', location_id FROM d
  UNION ALL SELECT source_file, row_no, 'series_id', series_id FROM d
  UNION ALL SELECT source_file, row_no, 'start_date', start_date FROM d
  UNION ALL SELECT source_file, row_no, 'user_id', user_id FROM d
), s AS (
  SELECT *, regexp_replace(value, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sv FROM cells
), judged AS (
  SELECT *,
    regexp_full_match(sv, '[0-9]+') AND TRY_CAST(sv AS BIGINT) IS NOT NULL AS is_int,
    regexp_full_match(sv, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sv, '%Y-%m-%d') IS NOT NULL AS is_date
  FROM s
)
SELECT source_file, row_no, column_name, value FROM judged
WHERE (column_name IN ('org_id', 'location_id', 'user_id') AND sv <> '' AND NOT is_int)
   OR (column_name = 'series_id' AND value <> '' AND NOT is_int)
   OR (column_name = 'start_date' AND sv <> '' AND NOT is_date)
