-- One row per email of the valid user_rows records; last non-empty value wins per field.
WITH bad AS (
  SELECT source_file, home_region_id FROM (
    SELECT source_file, home_region_id,
      regexp_replace(home_region_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sv
    FROM user_rows WHERE coalesce(home_region_id, '') <> ''
  ) WHERE NOT regexp_full_match(sv, '[0-9]+')
     OR TRY_CAST(sv AS BIGINT) NOT IN (SELECT id FROM orgs WHERE org_type = 'region')
), valid AS (
  SELECT * FROM user_rows u
  WHERE coalesce(nickname, '') <> '' AND coalesce(email, '') <> '' AND coalesce(home_region_id, '') <> ''
    AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.source_file = u.source_file AND b.home_region_id = u.home_region_id)
)
SELECT email,
  coalesce(arg_max(nickname, (received_at, source_file, row_no)) FILTER (WHERE coalesce(nickname, '') <> ''), '') AS nickname,
  coalesce(arg_max(first_name, (received_at, source_file, row_no)) FILTER (WHERE coalesce(first_name, '') <> ''), '') AS first_name,
  coalesce(arg_max(last_name, (received_at, source_file, row_no)) FILTER (WHERE coalesce(last_name, '') <> ''), '') AS last_name,
  coalesce(arg_max(home_region_id, (received_at, source_file, row_no)) FILTER (WHERE coalesce(home_region_id, '') <> ''), '') AS home_region_id,
  count(*) AS n_rows,
  arg_min(source_file, (received_at, source_file, row_no)) AS first_file,
  arg_min(row_no, (received_at, source_file, row_no)) AS first_row_no
FROM valid GROUP BY email
