SELECT * FROM f_life
