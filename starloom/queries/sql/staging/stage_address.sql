SELECT * FROM address
