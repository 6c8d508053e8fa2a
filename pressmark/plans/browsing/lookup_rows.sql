SELECT chart_id, slug, title, published FROM charts WHERE chart_id IN (SELECT chart_id FROM tag_links)
