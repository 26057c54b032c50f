-- Event instances moved to their surviving org.
WITH r AS (
  SELECT request_id, old_value, new_value,
    regexp_replace(old_value, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS so, regexp_replace(new_value, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sn
  FROM merge_requests WHERE kind = 'org'
), j AS (
  SELECT *, CASE WHEN regexp_full_match(so, '[0-9]+') THEN TRY_CAST(so AS BIGINT) END AS old_id,
    CASE WHEN regexp_full_match(sn, '[0-9]+') THEN TRY_CAST(sn AS BIGINT) END AS new_id
  FROM r
), firstr AS (
  SELECT request_id, old_id, new_id,
    CASE WHEN NOT regexp_full_match(so, '[0-9]+') OR NOT regexp_full_match(sn, '[0-9]+') THEN 'not_integer'
         WHEN old_id IS NULL OR old_id NOT IN (SELECT id FROM orgs) THEN 'old_unknown'
         WHEN new_id IS NULL OR new_id NOT IN (SELECT id FROM orgs) THEN 'new_unknown'
         WHEN old_id = new_id THEN 'same_org'
    END AS reason
  FROM j
), cand AS (
  SELECT * FROM firstr WHERE reason IS NULL
), conflict AS (
  SELECT request_id FROM cand
  WHERE old_id IN (SELECT old_id FROM cand GROUP BY old_id HAVING count(DISTINCT new_id) > 1)
     OR new_id IN (SELECT old_id FROM cand)
), mp AS (
  SELECT DISTINCT old_id, new_id FROM cand WHERE request_id NOT IN (SELECT request_id FROM conflict)
)
SELECT e.id, e.org_id AS previous_org_id, m.new_id AS org_id FROM event_instances e JOIN mp m ON m.old_id = e.org_id
