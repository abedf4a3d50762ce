-- The last valid delivery of every vote.
SELECT DISTINCT ON (vote_id) vote_id, created_at, post_id, vote_type_id
FROM $valid_votes
ORDER BY vote_id, delivery_id DESC
