-- uses: training_features
WITH predicted AS (
    SELECT actual_Y, CASE WHEN no_order_days >= 10 THEN 'cancel' ELSE 'renew' END AS guess,
           unnest(['cancel', 'renew']) AS positive_label
    FROM training_features
)
SELECT positive_label,
       count(actual_Y) AS n,
       count(*) FILTER (guess = positive_label AND actual_Y = positive_label) AS tp,
       count(*) FILTER (guess = positive_label AND actual_Y <> positive_label) AS fp,
       count(*) FILTER (guess <> positive_label AND actual_Y = positive_label) AS fn,
       count(*) FILTER (guess <> positive_label AND actual_Y <> positive_label) AS tn,
       coalesce(100 * (tp + tn) / nullif(n, 0), 0) AS accuracy,
       coalesce(100 * tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(100 * tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(200 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (VALUES ('cancel'), ('renew')) sides(positive_label)
LEFT JOIN predicted USING (positive_label)
GROUP BY positive_label
