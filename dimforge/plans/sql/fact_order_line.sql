SELECT * FROM f_line
