-- uses: in_period_orders, valid_ratings
SELECT user_subscription_id,
       count(rating) AS rating_count,
       coalesce(avg(rating), avg(avg(rating)) OVER ()) AS avg_rating,
       count(rating) = 0 AS imputed
FROM in_period_orders LEFT JOIN valid_ratings USING (order_id)
GROUP BY user_subscription_id
