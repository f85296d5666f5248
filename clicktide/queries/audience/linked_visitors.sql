WITH RECURSIVE usage AS (
    SELECT DISTINCT user_id, ip_address, user_agent
    FROM log_events
    WHERE user_id IS NOT NULL AND ip_address <> '' AND user_agent <> ''
), private_usage AS (
    SELECT *
    FROM usage
    QUALIFY count(*) OVER (PARTITION BY user_id) <= 10
        AND count(*) OVER (PARTITION BY ip_address, user_agent) <= 10
), links AS (
    SELECT DISTINCT one.user_id AS src, other.user_id AS dst
    FROM private_usage AS one
    JOIN private_usage AS other USING (ip_address, user_agent)
), reach(user_id, member) AS (
    SELECT user_id, user_id FROM log_events WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, dst FROM reach JOIN links ON src = member
)
SELECT
    user_id,
    min(member) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM usage WHERE usage.user_id = reach.user_id) AS devices
FROM reach
GROUP BY user_id
