-- Per user_rows file: upserted with distinct new and known emails, or rejected.
WITH bad_files AS (
  SELECT source_file FROM user_rows
  WHERE coalesce(nickname, '') = '' OR coalesce(email, '') = '' OR coalesce(home_region_id, '') = ''
  UNION
  SELECT source_file FROM (
    SELECT source_file, regexp_replace(home_region_id, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sv FROM user_rows WHERE coalesce(home_region_id, '') <> ''
  ) WHERE NOT regexp_full_match(sv, '[0-9]+') OR TRY_CAST(sv AS BIGINT) IS NULL
     OR TRY_CAST(sv AS BIGINT) NOT IN (SELECT id FROM orgs WHERE org_type = 'region')
), files AS (
  SELECT source_file, min(received_at) AS r FROM user_rows GROUP BY source_file
), passing AS (
  SELECT * FROM files WHERE source_file NOT IN (SELECT source_file FROM bad_files)
), emails AS (
  SELECT DISTINCT u.source_file, p.r, u.email FROM user_rows u JOIN passing p USING (source_file)
), firstf AS (
  SELECT email, arg_min(source_file, (r, source_file)) AS ff FROM emails GROUP BY email
), judged AS (
  SELECT e.source_file,
    (e.source_file = f.ff AND e.email NOT IN (SELECT email FROM users WHERE email IS NOT NULL)) AS ins
  FROM emails e JOIN firstf f USING (email)
), outcome AS (
  SELECT f.source_file, CASE WHEN p.source_file IS NULL THEN 'rejected' ELSE 'upserted' END AS outcome,
    (SELECT count(*) FROM judged j WHERE j.source_file = f.source_file AND j.ins) AS inserted,
    (SELECT count(*) FROM judged j WHERE j.source_file = f.source_file AND NOT j.ins) AS updated
  FROM files f LEFT JOIN passing p USING (source_file)
)
SELECT * FROM outcome
