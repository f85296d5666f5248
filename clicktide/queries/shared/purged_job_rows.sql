-- What the five jobs write without the users whose latest review calls them scripts.
WITH scripts AS (
    SELECT user_id
    FROM visitor_reviews
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) = 1
        AND verdict = 'script'
), counted AS (SELECT * FROM dated_lines ANTI JOIN scripts USING (user_id))
SELECT * FROM ({result_rows})
