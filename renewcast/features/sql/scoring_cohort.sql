-- uses: scoring_cohorts_by_day
SELECT * EXCLUDE (as_of) FROM scoring_cohorts_by_day WHERE as_of = TIMESTAMP '2024-06-30'
