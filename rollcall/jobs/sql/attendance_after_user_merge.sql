-- Every attendance row with its merge action and resulting user.
WITH r AS (
  SELECT request_id, old_value, new_value FROM merge_requests WHERE kind = 'user'
), s AS (
  SELECT r.request_id, (SELECT min(u.id) FROM users u WHERE u.email = r.new_value) AS new_id FROM r
), eo AS (
  SELECT e.request_id, u.id AS old_id
  FROM (SELECT request_id, unnest(string_split(old_value, ',')) AS email FROM r) e
  LEFT JOIN users u ON u.email = e.email
), agg AS (
  SELECT request_id, count(*) AS n_elems, count(DISTINCT old_id) AS n_users FROM eo GROUP BY request_id
), firstr AS (
  SELECT r.request_id, s.new_id,
    CASE WHEN r.old_value = '' THEN 'empty_list'
         WHEN a.n_elems <> a.n_users THEN 'unresolved_old'
         WHEN s.new_id IS NULL THEN 'unknown_survivor'
         WHEN EXISTS (SELECT 1 FROM eo WHERE eo.request_id = r.request_id AND eo.old_id = s.new_id) THEN 'self_merge'
    END AS reason
  FROM r JOIN s USING (request_id) JOIN agg a USING (request_id)
), cand AS (
  SELECT eo.request_id, eo.old_id, f.new_id FROM eo JOIN firstr f USING (request_id) WHERE f.reason IS NULL
), conflict AS (
  SELECT DISTINCT c.request_id FROM cand c
  WHERE c.old_id IN (SELECT old_id FROM cand GROUP BY old_id HAVING count(DISTINCT new_id) > 1)
     OR EXISTS (SELECT 1 FROM cand o WHERE o.old_id = c.new_id AND o.request_id <> c.request_id)
), mp AS (
  SELECT DISTINCT old_id, new_id FROM cand WHERE request_id NOT IN (SELECT request_id FROM conflict)
), lab AS (
  SELECT a.id, a.event_instance_id, a.user_id, a.is_planned, m.new_id,
    CASE WHEN m.new_id IS NULL THEN 'keep'
         WHEN EXISTS (SELECT 1 FROM attendance s WHERE s.event_instance_id = a.event_instance_id AND s.user_id = m.new_id AND s.is_planned) THEN 'drop_planned'
         WHEN EXISTS (SELECT 1 FROM attendance s WHERE s.event_instance_id = a.event_instance_id AND s.user_id = m.new_id AND NOT s.is_planned) THEN 'drop_actual'
         ELSE 'move' END AS action
  FROM attendance a LEFT JOIN mp m ON m.old_id = a.user_id
), att AS (
  SELECT id, event_instance_id, CASE WHEN action = 'move' THEN new_id ELSE user_id END AS user_id, is_planned, action, new_id FROM lab
)
SELECT id, event_instance_id, user_id, is_planned, action FROM att
