"""Reference DuckDB SQL defining the expected results of selected queries. Written for clarity, not scale."""

DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i + 1 : i + 5], ' ')
                                    FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
commons AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other FROM commons JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""

REPEATED_TEXT_SQL = """
WITH
texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (
    SELECT doc_id, unnest(range(octet_length(bytes))) AS place,
           unnest([bytes[i + 1 : i + 100] FOR i IN range(octet_length(bytes))]) AS string
    FROM texts
),
judged AS (
    SELECT *, octet_length(string) = 100
              AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeats
    FROM places
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed FROM judged
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(string[1:1]), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

TOP_COLLOCATIONS_SQL = r"""
WITH
pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
uses AS (
    SELECT lang, size,
           unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM split, range(1, 5) AS sizes (size)
),
counts AS (SELECT lang, size, phrase, count(*) AS f FROM uses GROUP BY ALL),
totals AS (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE size = 1 GROUP BY ALL),
candidates AS (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, f AS a FROM counts WHERE size >= 2 AND f >= 30
),
cuts AS (SELECT *, unnest(range(1, size)) AS k FROM candidates),
scored AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r,
           CAST(2000000 * CAST(a AS HUGEINT) // (head.f + tail.f) AS BIGINT) AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[1 : k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1 : c.size], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
),
inner_phrases AS (
    SELECT lang, array_to_string(words[i : j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 5) AS firsts (i), range(1, 5) AS lasts (j)
    WHERE i < j AND j <= size AND j - i + 1 < size
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) LEFT JOIN inner_phrases USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
"""

# Builds a prefix trie from a `dialogues` table with one row per conversation: its conv_id and list of `turns`.
PREFIX_TRIE_SQL = r"""
members AS (SELECT conv_id, turns, unnest(range(len(turns) + 1)) AS depth FROM dialogues),
nodes AS (
    SELECT turns[1 : depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(turns) = depth) AS ends
    FROM members GROUP BY ALL
),
families AS (SELECT path[1 : depth - 1] AS path, count(*) AS children FROM nodes WHERE depth > 0 GROUP BY ALL),
own AS (
    SELECT *, coalesce(children, 0) AS n_children,
           (n_convs - 1) * coalesce(len(regexp_extract_all(path[depth].text, '[^\x20\x09-\x0D]+')), 0) AS saved
    FROM nodes LEFT JOIN families USING (path)
),
subtrees AS (
    SELECT path[1 : top] AS path, count(*) FILTER (n_children = 0) AS n_leaves, sum(saved) AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM own) GROUP BY ALL
)
SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, n_children, n_leaves,
       CAST(saved_tokens AS BIGINT) AS saved_tokens, sha256(coalesce(own.ends, '')) AS ends_sha256
FROM own JOIN subtrees USING (path)
LEFT JOIN nodes parent ON parent.depth = own.depth - 1 AND parent.path = own.path[1 : own.depth - 1]
"""

CONVERSATION_PREFIXES_SQL = f"""
WITH
said AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
dialogues AS (
    SELECT conv_id, list(struct_pack(role, text) ORDER BY turn NULLS FIRST, role, text) AS turns
    FROM said WHERE conv_id IS NOT NULL GROUP BY conv_id
),
{PREFIX_TRIE_SQL}
"""
