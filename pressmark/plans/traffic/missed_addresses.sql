-- uses: stream_dead_page_hits
SELECT 'address' AS kind, slug AS text, n_views FROM stream_dead_page_hits
