SELECT response_id, entry_no, run_no, page_offset, name, url FROM page_entries
