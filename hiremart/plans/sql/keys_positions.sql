-- Positions of requisitions with status 3, 4 or 5; confidential ones included.
SELECT DISTINCT rp.pos_no AS pid
FROM req_positions rp JOIN opening o ON o.opening_id = rp.req_id
WHERE o.status_id IN (3, 4, 5)
