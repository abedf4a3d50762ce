SELECT types[1] AS first_type_id, types[-1] AS current_type_id,
    count(*) AS vote_count, sum(len(types))::BIGINT AS delivery_count
FROM (SELECT list(vote_type_id ORDER BY delivery_id) AS types FROM $valid_votes GROUP BY vote_id)
WHERE len(types) > 1
GROUP BY ALL
