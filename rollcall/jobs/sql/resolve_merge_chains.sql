-- Final survivor and hops of every merged-away id; NULL on a cycle.
WITH RECURSIVE r_u AS (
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
), r_t AS (
  SELECT request_id, old_value, new_value,
    CASE WHEN regexp_full_match(old_value, '[0-9]+') THEN TRY_CAST(old_value AS BIGINT) END AS old_id,
    CASE WHEN regexp_full_match(new_value, '[0-9]+') THEN TRY_CAST(new_value AS BIGINT) END AS new_id
  FROM merge_requests WHERE kind = 'event_type'
), firstr_t AS (
  SELECT request_id, old_id, new_id,
    CASE WHEN NOT regexp_full_match(old_value, '[0-9]+') OR NOT regexp_full_match(new_value, '[0-9]+') THEN 'not_digits'
         WHEN old_id = new_id THEN 'same_type'
         WHEN (SELECT count(*) FROM event_types e WHERE e.id = r_t.old_id) <> 1
           OR (SELECT count(*) FROM event_types e WHERE e.id = r_t.new_id) <> 1 THEN 'unknown_type'
    END AS reason
  FROM r_t
), cand_t AS (
  SELECT * FROM firstr_t WHERE reason IS NULL
), conflict_t AS (
  SELECT request_id FROM cand_t
  WHERE old_id IN (SELECT old_id FROM cand_t GROUP BY old_id HAVING count(DISTINCT new_id) > 1)
     OR new_id IN (SELECT old_id FROM cand_t)
), mp_t AS (
  SELECT DISTINCT old_id, new_id FROM cand_t WHERE request_id NOT IN (SELECT request_id FROM conflict_t)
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
), raw AS (
  SELECT DISTINCT 'user' AS merge_kind, eo_u.old_id, f.new_id FROM eo_u JOIN firstr_u f USING (request_id) WHERE f.reason IS NULL
  UNION SELECT DISTINCT 'event_type', old_id, new_id FROM firstr_t WHERE reason IS NULL
  UNION SELECT DISTINCT 'org', old_id, new_id FROM firstr_o WHERE reason IS NULL
), edges AS (
  SELECT * FROM raw WHERE (merge_kind, old_id) IN (SELECT merge_kind, old_id FROM raw GROUP BY ALL HAVING count(*) = 1)
), walk(merge_kind, start_id, cur, hops) AS (
  SELECT merge_kind, old_id, new_id, 1 FROM edges
  UNION ALL
  SELECT w.merge_kind, w.start_id, e.new_id, w.hops + 1 FROM walk w JOIN edges e ON e.merge_kind = w.merge_kind AND e.old_id = w.cur
  WHERE w.hops <= (SELECT count(*) FROM edges)
), last AS (
  SELECT merge_kind, start_id, max(hops) AS m, arg_max(cur, hops) AS cur FROM walk GROUP BY ALL
)
SELECT merge_kind, start_id AS old_id,
  CASE WHEN m > (SELECT count(*) FROM edges) THEN NULL ELSE cur END AS final_id,
  CASE WHEN m > (SELECT count(*) FROM edges) THEN NULL ELSE m END AS hops
FROM last
