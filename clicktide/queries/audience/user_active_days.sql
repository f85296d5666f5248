SELECT user_id, list(day ORDER BY day) AS active_days, count(*)::INT AS day_count
FROM user_days
WHERE day BETWEEN '20251020' AND '20251110'
GROUP BY user_id
