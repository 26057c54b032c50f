-- Instances whose stored head count is NULL or differs from their attendance rows.
WITH a AS (SELECT event_instance_id, count(*) AS n FROM attendance GROUP BY 1)
SELECT e.id, e.pax_count, coalesce(a.n, 0) AS attendance_rows
FROM event_instances e LEFT JOIN a ON a.event_instance_id = e.id
WHERE e.pax_count IS NULL OR e.pax_count <> coalesce(a.n, 0)
