SELECT * FROM located
