-- uses: in_period_orders
WITH given AS (
    SELECT order_id, user_subscription_id, rating AS given_rating,
           CASE WHEN rating <> -1 AND NOT isnan(rating) THEN rating END AS own
    FROM in_period_orders
    LEFT JOIN (SELECT DISTINCT order_id, rating FROM meal_ratings) USING (order_id)
)
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY given_rating NULLS LAST) AS rating_no,
       user_subscription_id,
       given_rating,
       coalesce(own, avg(own) OVER (PARTITION BY user_subscription_id)) AS rating,
       own IS NULL AND rating IS NOT NULL AS filled
FROM given
