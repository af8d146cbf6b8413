-- uses: training_features
-- One row per training subscription and non-null feature.
UNPIVOT (
    SELECT user_subscription_id, actual_Y,
           (subscription_type = 'renew')::DOUBLE AS subscription_type,
           COLUMNS(* EXCLUDE (user_subscription_id, actual_Y, subscription_type))::DOUBLE
    FROM training_features
) ON COLUMNS(* EXCLUDE (user_subscription_id, actual_Y)) INTO NAME feature VALUE x
