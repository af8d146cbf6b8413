SELECT DISTINCT order_id, rating FROM meal_ratings WHERE rating <> -1 AND NOT isnan(rating)
