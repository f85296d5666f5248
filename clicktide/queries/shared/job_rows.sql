-- What the five jobs write for the whole archive.
WITH counted AS (SELECT * FROM dated_lines)
SELECT * FROM ({result_rows})
