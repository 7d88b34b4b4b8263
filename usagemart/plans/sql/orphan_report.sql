SELECT * FROM (VALUES
 ('message_unknown_conversation', (SELECT count(*) FROM s_messages m WHERE NOT EXISTS (SELECT 1 FROM s_convos c WHERE c.id = m.conversation_id))),
 ('message_before_conversation', (SELECT count(*) FROM s_messages m JOIN s_convos c ON c.id = m.conversation_id WHERE c.created_at > m.created_at)),
 ('conversation_unknown_user', (SELECT count(*) FROM s_convos c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_users u WHERE u.id = c.user_id))),
 ('conversation_null_user', (SELECT count(*) FROM s_convos WHERE user_id IS NULL)),
 ('subscription_unknown_user', (SELECT count(*) FROM s_subs s WHERE NOT EXISTS (SELECT 1 FROM s_users u WHERE u.id = s.user_id))),
 ('subscription_unknown_plan', (SELECT count(*) FROM s_subs s WHERE NOT EXISTS (SELECT 1 FROM plans p WHERE p.id = s.plan_id))),
 ('review_unknown_message', (SELECT count(*) FROM s_reviews r WHERE NOT EXISTS (SELECT 1 FROM s_messages m WHERE m.id = r.message_id))),
 ('review_before_message', (SELECT count(*) FROM s_reviews r JOIN s_messages m ON m.id = r.message_id WHERE r.created_at < m.created_at)),
 ('app_review_unknown_user', (SELECT count(*) FROM s_app_reviews a WHERE NOT EXISTS (SELECT 1 FROM s_users u WHERE u.id = a.user_id)))
) AS t(check_name, rows)
