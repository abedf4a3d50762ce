SELECT created_at::DATE AS vote_date, vote_type_id, count(*) AS vote_count FROM $current_votes GROUP BY ALL
