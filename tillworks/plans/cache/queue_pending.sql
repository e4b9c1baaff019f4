WITH since_delete AS (
    SELECT DISTINCT * FROM kv_commands w
    WHERE op IN ('RPUSH', 'LPOP')
      AND NOT EXISTS (FROM kv_commands d WHERE d.op = 'DEL' AND d.entry_key = w.entry_key AND d.seq > w.seq)
), tails AS (
    SELECT *, sum(if(op = 'RPUSH', 1, -1)) OVER from_end AS surplus,
           count(*) FILTER (op = 'RPUSH') OVER from_end AS place_from_back
    FROM since_delete
    WINDOW from_end AS (PARTITION BY entry_key ORDER BY seq DESC)
), sized AS (
    -- A queue ends with as many items as the largest surplus of pushes in any tail of its log.
    SELECT *, max(surplus) OVER (PARTITION BY entry_key)::BIGINT AS queue_length FROM tails
)
SELECT entry_key, queue_length - place_from_back AS queue_position, seq AS push_seq, payload, queue_length
FROM sized
WHERE op = 'RPUSH' AND place_from_back <= queue_length
