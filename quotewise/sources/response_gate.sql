-- Landed responses (one per response_id) whose status is exactly 200.
SELECT DISTINCT response_id, received_at, body FROM quote_responses WHERE status = 200
