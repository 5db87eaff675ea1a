SELECT * FROM unconverted
