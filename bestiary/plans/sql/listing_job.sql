SELECT name, url FROM page_entries WHERE recency = 1 AND page_offset >= 0 AND page_offset % 60 = 0
