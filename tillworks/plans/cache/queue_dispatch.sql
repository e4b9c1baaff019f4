-- Every DEL starts a new, empty queue. Within one, the pops that found nothing are counted by the
-- largest excess of pops over pushes so far.
WITH commands AS (
    SELECT *, count(*) FILTER (op = 'DEL') OVER (PARTITION BY entry_key ORDER BY seq) AS life
    FROM (SELECT DISTINCT * FROM kv_commands)
), counted AS (
    SELECT *, count(*) FILTER (op = 'RPUSH') OVER so_far AS pushes,
           count(*) FILTER (op = 'LPOP') OVER so_far AS pops
    FROM commands
    WINDOW so_far AS (PARTITION BY entry_key, life ORDER BY seq)
), served AS (
    SELECT *, pops - greatest(0, max(pops - pushes) OVER (PARTITION BY entry_key, life ORDER BY seq)) AS taken
    FROM counted
    WHERE op = 'LPOP'
), takes AS (
    SELECT *, nullif(taken, lag(taken, 1, 0) OVER (PARTITION BY entry_key, life ORDER BY seq)) AS item
    FROM served
)
SELECT t.seq AS pop_seq, t.entry_key, p.seq AS push_seq, p.payload, t.pushes - t.taken AS waiting_after
FROM takes t
LEFT JOIN counted p ON p.op = 'RPUSH' AND p.entry_key = t.entry_key AND p.life = t.life AND p.pushes = t.item
