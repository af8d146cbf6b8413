-- uses: training_features
SELECT * REPLACE (round_even(avg_rating * 10, 0) / 10 AS avg_rating,
                  round_even(otif_late * 10, 0) / 10 * 100 AS otif_late)
FROM training_features
