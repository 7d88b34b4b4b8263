SELECT * FROM s_users
