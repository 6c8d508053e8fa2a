SELECT gdoc_id, node.*
FROM posts_gdocs, json_tree(CASE WHEN json_valid(content_json) THEN content_json END) node
