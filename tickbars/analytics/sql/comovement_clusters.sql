-- uses: peer_correlations
WITH RECURSIVE
    links AS (
        SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
        FROM peer_correlations
        WHERE correlation >= 0.6
    ),
    reached AS (
        SELECT symbol, other FROM links
        UNION
        SELECT reached.symbol, links.other FROM reached JOIN links ON links.symbol = reached.other
    )
SELECT symbol, min(other) AS cluster_symbol, count(*) AS cluster_size FROM reached GROUP BY symbol
