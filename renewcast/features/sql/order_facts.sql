-- uses: top_status_history, valid_ratings
WITH details AS (
    SELECT order_id, count(*) AS n, sum(total_saving) AS total
    FROM (SELECT DISTINCT order_id, user_delivery_time, total_saving FROM order_details)
    GROUP BY order_id
), issues AS (
    SELECT order_id, count(*) AS n, min(issue_id) AS issue_id
    FROM (SELECT DISTINCT order_id, issue_id FROM order_issue)
    GROUP BY order_id
), ratings AS (
    SELECT order_id, count(*) AS n
    FROM (SELECT DISTINCT order_id, rating FROM meal_ratings)
    GROUP BY order_id
), rated AS (
    SELECT order_id, count(*) AS n, sum(rating) AS total, min(rating) AS low_rating
    FROM valid_ratings
    GROUP BY order_id
)
SELECT id AS order_id, user_subscription_id, schedule_on, status,
       coalesce(details.n, 0) AS detail_rows,
       coalesce(details.total, 0)::DECIMAL(22, 2) AS order_saving,
       coalesce(issues.n, 0) AS issue_rows,
       issue_id,
       coalesce(ratings.n, 0) AS rating_rows,
       coalesce(rated.n, 0) AS valid_ratings,
       coalesce(rated.total, 0) AS rating_sum,
       low_rating,
       diff,
       coalesce(diff BETWEEN -15 AND 15, true) AS otif
FROM meal_orders
LEFT JOIN details ON details.order_id = id
LEFT JOIN issues ON issues.order_id = id
LEFT JOIN ratings ON ratings.order_id = id
LEFT JOIN rated ON rated.order_id = id
LEFT JOIN top_status_history top ON top.order_id = id AND history_status = 5
