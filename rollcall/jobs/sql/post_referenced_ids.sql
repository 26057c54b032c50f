-- Distinct integer ids per file and id column, with the records holding each.
WITH d AS (
  SELECT DISTINCT source_file, row_no, org_id, location_id, series_id, user_id FROM posts
), cells AS (
  SELECT source_file, row_no, 'org_id' AS column_name, org_id AS v FROM d
  UNION ALL SELECT source_file, row_no, 'location_id', location_id FROM d
  UNION ALL SELECT source_file, row_no, 'series_id', series_id FROM d
  UNION ALL SELECT source_file, row_no, 'user_id', user_id FROM d
), s AS (
  SELECT source_file, row_no, column_name, regexp_replace(coalesce(v, ''), '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v FROM cells
)
SELECT source_file, column_name, TRY_CAST(v AS BIGINT) AS id, count(*) AS records
FROM s WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
GROUP BY ALL
