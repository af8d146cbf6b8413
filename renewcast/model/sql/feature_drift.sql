-- uses: feature_names, model_examples, scoring_features
WITH sides AS (
    SELECT 'train' AS side, * FROM model_examples
    UNION ALL BY NAME
    SELECT 'score' AS side, * REPLACE ((subscription_type = 'renew')::INT AS subscription_type)
    FROM scoring_features
), input_values AS (
    SELECT side, feature, x
    FROM (SELECT side, COLUMNS(* EXCLUDE (side, actual_Y, cancelled_at))::DOUBLE FROM sides)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (side))))
), ranked AS (
    SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM input_values
    WHERE side = 'train' AND x IS NOT NULL
), edges AS (
    SELECT feature, list(DISTINCT x) AS edge_values
    FROM ranked
    WHERE list_contains([(k * n + 9) // 10 FOR k IN range(1, 10)], place)
    GROUP BY feature
), binned AS (
    SELECT feature,
           CASE WHEN x IS NULL THEN -1
                ELSE coalesce(len([edge FOR edge IN edge_values IF edge < x]), 0) END AS bin,
           count(*) FILTER (side = 'train') AS train,
           count(*) FILTER (side = 'score') AS score
    FROM input_values LEFT JOIN edges USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT *,
           (train + 0.5) / (sum(train) OVER same + 0.5 * count(*) OVER same) AS t,
           (score + 0.5) / (sum(score) OVER same + 0.5 * count(*) OVER same) AS s
    FROM binned
    WINDOW same AS (PARTITION BY feature)
)
SELECT feature, count(bin) AS bins,
       coalesce(sum(train), 0)::BIGINT AS train_rows,
       coalesce(sum(score), 0)::BIGINT AS score_rows,
       CASE WHEN train_rows > 0 AND score_rows > 0 THEN sum((s - t) * ln(s / t)) END AS psi
FROM feature_names LEFT JOIN shares USING (feature)
WHERE is_input
GROUP BY feature
