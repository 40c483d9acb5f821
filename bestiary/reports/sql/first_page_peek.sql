SELECT entry_no, name, url FROM page_entries
WHERE response_id = (SELECT arg_min(response_id, recency) FROM page_log WHERE page_offset = 0 AND page_limit = 60)
