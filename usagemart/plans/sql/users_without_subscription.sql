SELECT u.id AS user_id, u.created_at,
       (SELECT count(*) FROM s_messages m JOIN s_convos c ON c.id = m.conversation_id AND c.created_at <= m.created_at
        WHERE c.user_id = u.id) AS messages
FROM s_users u WHERE NOT EXISTS (SELECT 1 FROM s_subs s WHERE s.user_id = u.id)
