-- The steps of the shop's conversion funnel.
SELECT *
FROM (VALUES (0, '/home'), (1, '/products'), (2, '/cart'), (3, '/checkout')) AS steps(step, url)
