SELECT * FROM s_subs
