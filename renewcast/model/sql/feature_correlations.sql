-- uses: feature_names, feature_values
WITH measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_rows,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END
               AS correlation
    FROM feature_values a JOIN feature_values b USING (user_subscription_id)
    WHERE a.feature < b.feature
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(pair_rows, 0) AS pair_rows,
       correlation
FROM feature_names a
JOIN feature_names b ON a.feature < b.feature
LEFT JOIN measured m ON (m.feature_a, m.feature_b) = (a.feature, b.feature)
