SELECT * FROM s_convos
