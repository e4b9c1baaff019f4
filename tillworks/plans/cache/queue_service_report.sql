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
), progress AS (
    SELECT *, pops - greatest(0, max(pops - pushes) OVER (PARTITION BY entry_key, life ORDER BY seq)) AS taken
    FROM counted
), steps AS (
    SELECT *, nullif(taken, lag(taken, 1, 0) OVER (PARTITION BY entry_key, life ORDER BY seq)) AS item
    FROM progress
), waits AS (
    SELECT s.*, s.pushes - s.taken AS backlog, epoch_us(s.issued_at) - epoch_us(p.issued_at) AS wait_micros
    FROM steps s
    LEFT JOIN counted p
        ON p.op = 'RPUSH' AND p.entry_key = s.entry_key AND p.life = s.life AND p.pushes = s.item
)
SELECT entry_key, count(*) FILTER (op = 'RPUSH') AS pushed, count(item) AS served,
       pushed - served - arg_max(backlog, seq) AS discarded, arg_max(backlog, seq) AS waiting,
       count(*) FILTER (op = 'LPOP') - served AS empty_pops, max(backlog) AS peak_length,
       sum(wait_micros) / 1000000 / count(item) AS mean_wait_seconds,
       max(wait_micros) / 1000000 AS max_wait_seconds
FROM waits
GROUP BY entry_key
HAVING bool_or(op IN ('RPUSH', 'LPOP'))
