-- Frame contents held by two or more distinct frame_seq values, compared byte for byte.
WITH frames AS (SELECT DISTINCT frame_seq, received_at, frame FROM ticker_frames)
SELECT min(frame_seq) AS first_seq, count(*) AS copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, octet_length(frame) AS bytes
FROM frames
GROUP BY frame
HAVING count(*) >= 2
