SELECT * FROM shoppers
