-- uses: feature_names, feature_values
-- The area follows from the sum of the cancelling rows' mid-ranks (Mann and Whitney).
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY feature ORDER BY round(x, 6))
               + (count(*) OVER (PARTITION BY feature, round(x, 6)) - 1) / 2 AS mid_rank
    FROM feature_values
)
SELECT feature,
       count(*) FILTER (actual_Y = 'cancel') AS cancel_rows,
       count(*) FILTER (actual_Y = 'renew') AS renew_rows,
       avg(x) FILTER (actual_Y = 'cancel') AS cancel_mean,
       avg(x) FILTER (actual_Y = 'renew') AS renew_mean,
       (sum(mid_rank) FILTER (actual_Y = 'cancel') - cancel_rows * (cancel_rows + 1) / 2)
           / nullif(cancel_rows * renew_rows, 0) AS auc
FROM feature_names LEFT JOIN ranked USING (feature)
GROUP BY feature
