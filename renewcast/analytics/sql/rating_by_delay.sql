-- uses: order_facts
SELECT (floor(-diff / 5) * 5)::BIGINT AS delay_from, count(*) AS order_count,
       count(*) FILTER (valid_ratings > 0) AS rated_orders,
       sum(rating_sum) / nullif(sum(valid_ratings), 0) AS mean_rating,
       count(issue_id) / count(*) AS issue_share
FROM order_facts
WHERE diff IS NOT NULL
GROUP BY delay_from
