SELECT post_id, vote_type_id, count(*) AS vote_count,
    count(*) / sum(count(*)) OVER (PARTITION BY post_id) AS vote_share
FROM $current_votes
GROUP BY post_id, vote_type_id
