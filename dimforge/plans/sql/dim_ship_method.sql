SELECT * FROM d_ship
