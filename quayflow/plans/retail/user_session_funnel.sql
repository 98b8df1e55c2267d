WITH actions AS (
    SELECT user_id, event_time::TIMESTAMP AS event_time, event_type, coalesce(category, 'unknown') AS category,
        row_number() OVER timeline AS place,
        coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) > 1800000000, true) AS opens
    FROM user_activity LEFT JOIN item_categories USING (item_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, seq)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY place) AS visit FROM actions
), viewed AS (
    SELECT *, min(place) FILTER (event_type = 'view') OVER (PARTITION BY user_id, visit) AS view_place
    FROM numbered
), carted AS (
    SELECT *,
        min(place) FILTER (event_type = 'add_to_cart' AND place > view_place)
            OVER (PARTITION BY user_id, visit) AS cart_place
    FROM viewed
)
SELECT
    user_id,
    min(event_time) AS session_start,
    max(event_time) AS last_action_time,
    count(*) AS actions,
    arg_min(category, place) AS entry_category,
    max(CASE
        WHEN event_type = 'purchase' AND place > cart_place THEN 3
        WHEN cart_place IS NOT NULL THEN 2
        WHEN view_place IS NOT NULL THEN 1
        ELSE 0
    END) AS funnel_depth
FROM carted
GROUP BY user_id, visit
