-- The topic's ranking beside that of the cleaned raw files.
WITH shop_events AS {{raw_events}},
windowed AS (
    SELECT *, (event_time // 30000 - step) * 30000 AS opens, opens + 120000 AS closes
    FROM (SELECT *, unnest(range(4)) AS step FROM {{history}})
    WHERE closes <= (SELECT max(closed_through) FROM {{topic_events}})
),
hot AS {{topic_rankings}},
cold AS {{window_rankings}}
SELECT
    window_end,
    ranking,
    hot.product_id AS hot_product_id,
    hot.views AS hot_views,
    cold.product_id AS cold_product_id,
    cold.views AS cold_views,
    coalesce(hot.product_id = cold.product_id AND hot.views = cold.views, false) AS agrees
FROM hot FULL JOIN cold USING (window_end, ranking)
