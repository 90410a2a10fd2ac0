SELECT * FROM taxed
