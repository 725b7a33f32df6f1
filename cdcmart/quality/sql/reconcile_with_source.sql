WITH $landed, $differences
SELECT * FROM differences
