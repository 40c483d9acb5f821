SELECT id, stat_total,
    rank() OVER (ORDER BY stat_total DESC) AS total_rank,
    cume_dist() OVER (ORDER BY stat_total) AS share_at_or_below
FROM rated
