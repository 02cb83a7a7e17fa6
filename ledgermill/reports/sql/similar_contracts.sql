WITH method_sets AS (
    SELECT address, list(DISTINCT selector ORDER BY selector) AS methods
    FROM (SELECT address, unnest(selectors) AS selector FROM ledger_contracts)
    WHERE selector IS NOT NULL
    GROUP BY address
), designs AS (
    SELECT min(address) AS design, len(methods) AS size, unnest(methods) AS selector
    FROM method_sets GROUP BY methods
)
SELECT a.design AS design_a, b.design AS design_b, CAST(count(*) AS INTEGER) AS shared_methods,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM designs AS a JOIN designs AS b ON a.selector = b.selector AND a.design < b.design
GROUP BY a.design, b.design, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
