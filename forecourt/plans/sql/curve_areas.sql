SELECT * FROM areas
