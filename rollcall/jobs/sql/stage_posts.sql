-- Distinct posts records as text, numbered densely in (source_file, row_no) order.
WITH d AS (
  SELECT DISTINCT ON (source_file, row_no)
    source_file, row_no, received_at,
    coalesce(org_id, '') AS org_id, coalesce(location_id, '') AS location_id,
    coalesce(series_id, '') AS series_id, coalesce(start_date, '') AS start_date,
    coalesce(start_time, '') AS start_time, coalesce(name, '') AS name,
    coalesce(description, '') AS description, coalesce(backblast, '') AS backblast,
    coalesce(user_id, '') AS user_id, coalesce(post_type, '') AS post_type
  FROM posts
)
SELECT row_number() OVER (ORDER BY source_file, row_no) AS seq, * FROM d
