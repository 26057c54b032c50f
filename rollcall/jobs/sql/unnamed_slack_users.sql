-- Emails of users with no display name, one row per chat account with a slack_id.
SELECT u.email
FROM users u JOIN slack_users s ON s.user_id = u.id
WHERE (u.nickname IS NULL OR u.nickname = '') AND s.slack_id IS NOT NULL AND u.email IS NOT NULL
