SELECT response_id, requested_at, id, decoded.name, base_experience, height, weight, species_name, n_moves
FROM detail_log JOIN decoded USING (response_id)
WHERE detail_log.name = 'zorvanth' ORDER BY recency LIMIT 1
