-- The delivery that is kept as a table.
SELECT * FROM sabana
