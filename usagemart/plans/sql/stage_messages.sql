SELECT * FROM s_messages
