WITH RECURSIVE links AS (
    SELECT b.block_hash, p.block_hash AS parent
    FROM dated_blocks AS b LEFT JOIN dated_blocks AS p
        ON p.block_hash = b.parent_hash AND p.block_number < b.block_number
), placed AS (
    SELECT block_hash, block_hash AS root_hash, CAST(0 AS BIGINT) AS depth
    FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.block_hash, root_hash, depth + 1
    FROM placed JOIN links ON parent = placed.block_hash
), main_chain AS (
    SELECT first(block_hash ORDER BY depth DESC, block_hash) AS block_hash
    FROM placed GROUP BY root_hash
    UNION ALL
    SELECT parent FROM main_chain JOIN links USING (block_hash) WHERE parent IS NOT NULL
)
SELECT *, block_hash IN (SELECT block_hash FROM main_chain) AS on_main FROM placed
