WITH sets AS MATERIALIZED (SELECT *, string_split(category_ids, ',')::BIGINT[] AS ids FROM (${frequent_category_sets}))
SELECT given.category_ids AS given_category_ids, offered.ids[1] AS category_id, whole.order_count,
    whole.order_count / given.order_count AS confidence, confidence / offered.support AS lift
FROM sets given
JOIN sets offered ON offered.set_size = 1
JOIN sets whole ON whole.ids = list_sort(given.ids || offered.ids)
