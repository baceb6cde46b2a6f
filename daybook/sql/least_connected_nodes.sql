-- Each node of links(a, b) with the least node that it is connected to.
WITH RECURSIVE edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(node, origin) AS (
    SELECT a, a FROM edges WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = node WHERE origin < b
)
SELECT node, min(origin) AS identity FROM reached GROUP BY node
