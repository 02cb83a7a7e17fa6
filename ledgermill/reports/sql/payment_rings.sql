WITH RECURSIVE edges AS (
    SELECT DISTINCT from_address AS src, to_address AS dst FROM ledger_txs
    WHERE from_address <> to_address AND value >= 10000000000000000000
), paths AS (
    SELECT src, dst FROM edges
    UNION SELECT paths.src, edges.dst FROM paths JOIN edges ON edges.src = paths.dst
), members AS (
    SELECT a.src AS address, min(a.dst) AS ring_id, count(*) AS ring_size
    FROM paths AS a JOIN paths AS b ON a.src = b.dst AND a.dst = b.src
    GROUP BY a.src
), rings AS (
    SELECT a.ring_id, count(*) AS edge_count
    FROM edges JOIN members AS a ON a.address = src JOIN members AS b ON b.address = dst
    WHERE a.ring_id = b.ring_id
    GROUP BY a.ring_id
)
SELECT address, ring_id, ring_size, edge_count FROM members JOIN rings USING (ring_id)
