SELECT * FROM (
    SELECT 'chart' AS item_kind, chart_id AS item_id, tag_id, title AS item_label
    FROM tag_links JOIN charts USING (chart_id)
    UNION SELECT 'dataset', dataset_id, tag_id, dataset_name FROM tag_links JOIN datasets USING (dataset_id)
    UNION SELECT 'post', post_id, tag_id, title FROM tag_links JOIN posts USING (post_id))
JOIN tags USING (tag_id)
