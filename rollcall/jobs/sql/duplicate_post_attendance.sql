-- One person listed more than once for a workout of one file (raw texts).
WITH d AS (
  SELECT DISTINCT source_file, row_no, coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id,
    coalesce(series_id, '') AS series_id, coalesce(start_date, '') AS start_date, coalesce(name, '') AS name,
    coalesce(user_id, '') AS user_id
  FROM posts
)
SELECT source_file, org_id, location_id, series_id, start_date, name, user_id,
  count(*) AS n, list_sort(list(row_no)) AS row_nos
FROM d GROUP BY ALL HAVING count(*) > 1
