-- Four totals of the event type merge.
WITH r AS (
  SELECT request_id, old_value, new_value,
    CASE WHEN regexp_full_match(old_value, '[0-9]+') THEN TRY_CAST(old_value AS BIGINT) END AS old_id,
    CASE WHEN regexp_full_match(new_value, '[0-9]+') THEN TRY_CAST(new_value AS BIGINT) END AS new_id
  FROM merge_requests WHERE kind = 'event_type'
), firstr AS (
  SELECT request_id, old_id, new_id,
    CASE WHEN NOT regexp_full_match(old_value, '[0-9]+') OR NOT regexp_full_match(new_value, '[0-9]+') THEN 'not_digits'
         WHEN old_id = new_id THEN 'same_type'
         WHEN (SELECT count(*) FROM event_types e WHERE e.id = r.old_id) <> 1
           OR (SELECT count(*) FROM event_types e WHERE e.id = r.new_id) <> 1 THEN 'unknown_type'
    END AS reason
  FROM r
), cand AS (
  SELECT * FROM firstr WHERE reason IS NULL
), conflict AS (
  SELECT request_id FROM cand
  WHERE old_id IN (SELECT old_id FROM cand GROUP BY old_id HAVING count(DISTINCT new_id) > 1)
     OR new_id IN (SELECT old_id FROM cand)
), mp AS (
  SELECT DISTINCT old_id, new_id FROM cand WHERE request_id NOT IN (SELECT request_id FROM conflict)
), t_series AS (
  SELECT id, unnest(event_type_ids) AS tag FROM series
), tm_series AS (
  SELECT t.id, t.tag, m.new_id AS target FROM t_series t LEFT JOIN mp m ON m.old_id = t.tag
), lab_series AS (
  SELECT tm.id, tm.tag, tm.target,
    CASE WHEN tm.target IS NULL THEN 'keep'
         WHEN EXISTS (SELECT 1 FROM tm_series o WHERE o.id = tm.id AND o.target IS NULL AND o.tag = tm.target) THEN 'drop'
         WHEN tm.tag = (SELECT min(l.tag) FROM tm_series l WHERE l.id = tm.id AND l.target = tm.target) THEN 'retag'
         ELSE 'drop' END AS kind
  FROM tm_series tm
), after_series AS (
  SELECT s.id,
    coalesce(list_sort(list(CASE WHEN l.kind = 'retag' THEN l.target ELSE l.tag END) FILTER (WHERE l.kind <> 'drop')), []) AS event_type_ids,
    count(l.id) FILTER (WHERE l.kind = 'drop') AS dropped,
    count(l.id) FILTER (WHERE l.kind = 'retag') AS retagged
  FROM series s LEFT JOIN lab_series l ON l.id = s.id GROUP BY s.id
), t_event_instances AS (
  SELECT id, unnest(event_type_ids) AS tag FROM event_instances
), tm_event_instances AS (
  SELECT t.id, t.tag, m.new_id AS target FROM t_event_instances t LEFT JOIN mp m ON m.old_id = t.tag
), lab_event_instances AS (
  SELECT tm.id, tm.tag, tm.target,
    CASE WHEN tm.target IS NULL THEN 'keep'
         WHEN EXISTS (SELECT 1 FROM tm_event_instances o WHERE o.id = tm.id AND o.target IS NULL AND o.tag = tm.target) THEN 'drop'
         WHEN tm.tag = (SELECT min(l.tag) FROM tm_event_instances l WHERE l.id = tm.id AND l.target = tm.target) THEN 'retag'
         ELSE 'drop' END AS kind
  FROM tm_event_instances tm
), after_event_instances AS (
  SELECT s.id,
    coalesce(list_sort(list(CASE WHEN l.kind = 'retag' THEN l.target ELSE l.tag END) FILTER (WHERE l.kind <> 'drop')), []) AS event_type_ids,
    count(l.id) FILTER (WHERE l.kind = 'drop') AS dropped,
    count(l.id) FILTER (WHERE l.kind = 'retag') AS retagged
  FROM event_instances s LEFT JOIN lab_event_instances l ON l.id = s.id GROUP BY s.id
)
SELECT (SELECT sum(dropped + retagged) FROM after_series) AS series_affected,
  (SELECT sum(dropped + retagged) FROM after_event_instances) AS instances_affected,
  (SELECT sum(dropped) FROM after_series) + (SELECT sum(dropped) FROM after_event_instances) AS duplicates_removed,
  (SELECT sum(retagged) FROM after_series) + (SELECT sum(retagged) FROM after_event_instances) AS records_updated
