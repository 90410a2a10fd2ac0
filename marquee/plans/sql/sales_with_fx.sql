SELECT * FROM with_fx
