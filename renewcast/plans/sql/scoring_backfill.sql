-- uses: scoring_features_by_day
SELECT * FROM scoring_features_by_day WHERE as_of BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
