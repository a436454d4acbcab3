"""Reference SQL (DuckDB dialect) for the shingle and exact-Jaccard jobs, written the direct way:
every shingle generated by a series, and pairs found by joining all shingle rows."""

OPCODE_SHINGLES_SQL = r"""
WITH l AS (
  SELECT listing_id,
         list_filter(
           list_transform(regexp_split_to_array(opcodes, '\r?\n'),
                          lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
           lambda x: x <> '') AS lines
  FROM opcode_listings
)
SELECT DISTINCT listing_id, array_to_string(lines[i:i + 4], chr(10)) AS shingle, len(lines)::BIGINT AS n_lines
FROM l, LATERAL (SELECT unnest(generate_series(1, len(lines) - 4)) AS i)
WHERE len(lines) >= 5
"""

OPCODE_SIMILAR_PAIRS_SQL = f"""
WITH s AS ({OPCODE_SHINGLES_SQL}),
n AS (SELECT listing_id, count(*) AS k FROM s GROUP BY listing_id),
o AS (
  SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, count(*) AS shared
  FROM s a JOIN s b ON a.shingle = b.shingle AND a.listing_id < b.listing_id
  GROUP BY 1, 2
)
SELECT o.listing_a, o.listing_b, o.shared::BIGINT AS shared,
       o.shared / (na.k + nb.k - o.shared)::DOUBLE AS jaccard
FROM o JOIN n na ON na.listing_id = o.listing_a JOIN n nb ON nb.listing_id = o.listing_b
WHERE o.shared / (na.k + nb.k - o.shared)::DOUBLE >= 0.8
"""
