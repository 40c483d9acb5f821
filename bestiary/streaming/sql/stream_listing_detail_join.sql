SELECT DISTINCT entry.response_id AS page_response_id, detail.response_id AS detail_response_id, name,
    entry.requested_at AS listed_at, detail.requested_at AS fetched_at
FROM page_entries entry JOIN detail_log detail USING (name)
WHERE entry.usable AND good AND fetched_at >= listed_at AND fetched_at < listed_at + INTERVAL 48 HOUR
