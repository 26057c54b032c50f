-- First missing required cell ('' or NULL) of each user_rows record.
SELECT source_file, row_no,
  CASE WHEN coalesce(nickname, '') = '' THEN 'nickname'
       WHEN coalesce(email, '') = '' THEN 'email'
       ELSE 'home_region_id' END AS column_name
FROM user_rows
WHERE coalesce(nickname, '') = '' OR coalesce(email, '') = '' OR coalesce(home_region_id, '') = ''
