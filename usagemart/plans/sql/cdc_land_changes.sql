SELECT * FROM msg_ev
