WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY tag_id) AS n_items
    FROM (SELECT DISTINCT * FROM tag_links UNPIVOT (item_id FOR item_kind IN (chart_id, dataset_id, post_id))))
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS n_shared,
       count(*) / (any_value(a.n_items) + any_value(b.n_items) - count(*)) AS overlap
FROM links a JOIN links b USING (item_kind, item_id) WHERE a.tag_id < b.tag_id GROUP BY ALL
