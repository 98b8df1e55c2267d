WITH actions AS (
    SELECT seq, user_id, coalesce(category, 'unknown') AS interest
    FROM user_activity LEFT JOIN item_categories USING (item_id)
    WHERE user_id IS NOT NULL
)
SELECT
    seq, user_id,
    interest AS recommended_category,
    'Based on your interest in ' || interest AS reason,
    list(interest) OVER (PARTITION BY user_id ORDER BY seq ROWS 2 PRECEDING) AS recent_categories
FROM actions
