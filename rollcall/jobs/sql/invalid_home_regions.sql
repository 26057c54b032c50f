-- Non-empty home region values that are not integers or not a region's id.
WITH v AS (
  SELECT source_file, home_region_id AS value, count(*) AS records,
    regexp_replace(home_region_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sv
  FROM user_rows WHERE coalesce(home_region_id, '') <> '' GROUP BY source_file, home_region_id
), j AS (
  SELECT *, CASE WHEN regexp_full_match(sv, '[0-9]+') THEN TRY_CAST(sv AS BIGINT) END AS rid FROM v
)
SELECT source_file, value,
  CASE WHEN regexp_full_match(sv, '[0-9]+') THEN 'not_region' ELSE 'non_integer' END AS reason, records
FROM j
WHERE rid IS NULL OR rid NOT IN (SELECT id FROM orgs WHERE org_type = 'region')
