SELECT * FROM contracted
