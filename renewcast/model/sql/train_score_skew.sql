-- uses: feature_names, rounded_training_features, scoring_features_by_day
WITH sides AS (
    SELECT 'train' AS side, * FROM rounded_training_features
    UNION ALL BY NAME
    SELECT 'score' AS side, * EXCLUDE (as_of, cancelled_at)
    FROM scoring_features_by_day WHERE as_of = DATE '2024-04-30'
), side_values AS (
    SELECT *
    FROM (SELECT side, user_subscription_id AS id,
                 (COLUMNS('subscription_type|actual_Y') = 'renew')::DOUBLE,
                 COLUMNS(* EXCLUDE (side, user_subscription_id, subscription_type, actual_Y))
                     ::DOUBLE
          FROM sides)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (side, id))))
), pairs AS (
    SELECT id, feature, t.x AS train, s.x AS score
    FROM side_values t JOIN side_values s USING (id, feature)
    WHERE t.side = 'train' AND s.side = 'score'
)
SELECT feature, count(id) AS pair_rows,
       count(*) FILTER (abs(train - score) > 1e-6 OR (train IS NULL) <> (score IS NULL))
           AS differing_rows,
       avg(train) AS train_mean,
       avg(score) AS score_mean
FROM (SELECT feature FROM feature_names WHERE is_input UNION ALL SELECT 'actual_Y')
LEFT JOIN pairs USING (feature)
GROUP BY feature
