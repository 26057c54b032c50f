-- Head counts recomputed from attendance for every instance.
WITH a AS (SELECT event_instance_id, count(*) AS n FROM attendance GROUP BY 1)
SELECT e.id, coalesce(a.n, 0) AS pax_count, (e.pax_count IS NULL OR e.pax_count <> coalesce(a.n, 0)) AS changed
FROM event_instances e LEFT JOIN a ON a.event_instance_id = e.id
