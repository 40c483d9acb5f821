SELECT page_offset, entry_no, name, url FROM page_entries WHERE recency = 1 AND page_offset IN (0, 60, 120, 180)
