-- What still refers to users and orgs about to be deleted after the merges.
WITH r_u AS (
  SELECT request_id, old_value, new_value FROM merge_requests WHERE kind = 'user'
), s_u AS (
  SELECT r_u.request_id, (SELECT min(u.id) FROM users u WHERE u.email = r_u.new_value) AS new_id FROM r_u
), eo_u AS (
  SELECT e.request_id, u.id AS old_id
  FROM (SELECT request_id, unnest(string_split(old_value, ',')) AS email FROM r_u) e
  LEFT JOIN users u ON u.email = e.email
), agg_u AS (
  SELECT request_id, count(*) AS n_elems, count(DISTINCT old_id) AS n_users FROM eo_u GROUP BY request_id
), firstr_u AS (
  SELECT r_u.request_id, s_u.new_id,
    CASE WHEN r_u.old_value = '' THEN 'empty_list'
         WHEN a.n_elems <> a.n_users THEN 'unresolved_old'
         WHEN s_u.new_id IS NULL THEN 'unknown_survivor'
         WHEN EXISTS (SELECT 1 FROM eo_u WHERE eo_u.request_id = r_u.request_id AND eo_u.old_id = s_u.new_id) THEN 'self_merge'
    END AS reason
  FROM r_u JOIN s_u USING (request_id) JOIN agg_u a USING (request_id)
), cand_u AS (
  SELECT eo_u.request_id, eo_u.old_id, f.new_id FROM eo_u JOIN firstr_u f USING (request_id) WHERE f.reason IS NULL
), conflict_u AS (
  SELECT DISTINCT c.request_id FROM cand_u c
  WHERE c.old_id IN (SELECT old_id FROM cand_u GROUP BY old_id HAVING count(DISTINCT new_id) > 1)
     OR EXISTS (SELECT 1 FROM cand_u o WHERE o.old_id = c.new_id AND o.request_id <> c.request_id)
), mp_u AS (
  SELECT DISTINCT old_id, new_id FROM cand_u WHERE request_id NOT IN (SELECT request_id FROM conflict_u)
), lab_u AS (
  SELECT a.id, a.event_instance_id, a.user_id, a.is_planned, m.new_id,
    CASE WHEN m.new_id IS NULL THEN 'keep'
         WHEN EXISTS (SELECT 1 FROM attendance sv WHERE sv.event_instance_id = a.event_instance_id AND sv.user_id = m.new_id AND sv.is_planned) THEN 'drop_planned'
         WHEN EXISTS (SELECT 1 FROM attendance sv WHERE sv.event_instance_id = a.event_instance_id AND sv.user_id = m.new_id AND NOT sv.is_planned) THEN 'drop_actual'
         ELSE 'move' END AS action
  FROM attendance a LEFT JOIN mp_u m ON m.old_id = a.user_id
), att_u AS (
  SELECT id, event_instance_id, CASE WHEN action = 'move' THEN new_id ELSE user_id END AS user_id, is_planned, action, new_id FROM lab_u
), glab_u AS (
  SELECT g.*, m.new_id,
    CASE WHEN m.new_id IS NULL THEN 'keep'
         WHEN g.grant_kind = 'role' AND EXISTS (
           SELECT 1 FROM user_grants sv WHERE sv.grant_kind = 'role' AND sv.user_id = m.new_id
             AND sv.grant_id = g.grant_id AND sv.org_id = g.org_id) THEN 'drop'
         ELSE 'move' END AS action
  FROM user_grants g LEFT JOIN mp_u m ON m.old_id = g.user_id
), gr_u AS (
  SELECT id, grant_kind, grant_id, grant_name, CASE WHEN action = 'move' THEN new_id ELSE user_id END AS user_id, org_id, action
  FROM glab_u WHERE action <> 'drop'
), refs_u AS (
  SELECT user_id FROM slack_users WHERE user_id IS NULL OR user_id NOT IN (SELECT old_id FROM mp_u)
  UNION ALL SELECT user_id FROM gr_u
  UNION ALL SELECT user_id FROM att_u WHERE action NOT LIKE 'drop%'
), blocked_u AS (
  SELECT DISTINCT new_id FROM mp_u WHERE old_id IN (SELECT user_id FROM refs_u WHERE user_id IS NOT NULL)
), deleted_u AS (
  SELECT old_id FROM mp_u WHERE new_id NOT IN (SELECT new_id FROM blocked_u)
), r_o AS (
  SELECT request_id, old_value, new_value,
    regexp_replace(old_value, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS so, regexp_replace(new_value, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sn
  FROM merge_requests WHERE kind = 'org'
), j_o AS (
  SELECT *, CASE WHEN regexp_full_match(so, '[0-9]+') THEN TRY_CAST(so AS BIGINT) END AS old_id,
    CASE WHEN regexp_full_match(sn, '[0-9]+') THEN TRY_CAST(sn AS BIGINT) END AS new_id
  FROM r_o
), firstr_o AS (
  SELECT request_id, old_id, new_id,
    CASE WHEN NOT regexp_full_match(so, '[0-9]+') OR NOT regexp_full_match(sn, '[0-9]+') THEN 'not_integer'
         WHEN old_id IS NULL OR old_id NOT IN (SELECT id FROM orgs) THEN 'old_unknown'
         WHEN new_id IS NULL OR new_id NOT IN (SELECT id FROM orgs) THEN 'new_unknown'
         WHEN old_id = new_id THEN 'same_org'
    END AS reason
  FROM j_o
), cand_o AS (
  SELECT * FROM firstr_o WHERE reason IS NULL
), conflict_o AS (
  SELECT request_id FROM cand_o
  WHERE old_id IN (SELECT old_id FROM cand_o GROUP BY old_id HAVING count(DISTINCT new_id) > 1)
     OR new_id IN (SELECT old_id FROM cand_o)
), mp_o AS (
  SELECT DISTINCT old_id, new_id FROM cand_o WHERE request_id NOT IN (SELECT request_id FROM conflict_o)
), s_after_o AS (
  SELECT s.id, coalesce(m.new_id, s.org_id) AS org_id FROM series s LEFT JOIN mp_o m ON m.old_id = s.org_id
), i_after_o AS (
  SELECT e.id, coalesce(m.new_id, e.org_id) AS org_id FROM event_instances e LEFT JOIN mp_o m ON m.old_id = e.org_id
), refs_o AS (
  SELECT parent_id AS ref FROM orgs UNION ALL SELECT org_id FROM locations UNION ALL SELECT home_region_id FROM users
  UNION ALL SELECT org_id FROM user_grants UNION ALL SELECT org_id FROM s_after_o UNION ALL SELECT org_id FROM i_after_o
), blocking_o AS (
  SELECT m.old_id, count(r.ref) AS blocking_rows FROM mp_o m LEFT JOIN refs_o r ON r.ref = m.old_id GROUP BY m.old_id
), uref AS (
  SELECT 'slack_users' AS child_table, user_id FROM slack_users WHERE user_id IS NULL OR user_id NOT IN (SELECT old_id FROM mp_u)
  UNION ALL SELECT 'user_grants', user_id FROM gr_u
  UNION ALL SELECT 'attendance', user_id FROM att_u WHERE action NOT LIKE 'drop%'
), oref AS (
  SELECT 'orgs' AS child_table, 'parent_id' AS child_column, parent_id AS ref FROM orgs
  UNION ALL SELECT 'locations', 'org_id', org_id FROM locations
  UNION ALL SELECT 'users', 'home_region_id', home_region_id FROM users
  UNION ALL SELECT 'user_grants', 'org_id', org_id FROM gr_u
  UNION ALL SELECT 'series', 'org_id', org_id FROM s_after_o
  UNION ALL SELECT 'event_instances', 'org_id', org_id FROM i_after_o
)
SELECT 'users' AS parent_table, user_id AS key, child_table, 'user_id' AS child_column, count(*) AS rows
FROM uref WHERE user_id IN (SELECT old_id FROM mp_u) GROUP BY ALL
UNION ALL
SELECT 'orgs', ref, child_table, child_column, count(*) FROM oref WHERE ref IN (SELECT old_id FROM mp_o) GROUP BY ALL
