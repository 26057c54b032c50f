-- (old_id, new_id) of passing event type merge requests.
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
)
SELECT old_id, new_id FROM mp
