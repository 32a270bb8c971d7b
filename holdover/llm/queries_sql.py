"""DuckDB reference SQL for the exactly computable parts of the ``queries`` results, favouring clarity over speed."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TEXT_METRICS = rf"""
WITH split AS (
    SELECT doc_id, {_TEXT} AS body, {_WORDS.format("body")} AS words,
           [line FOR line IN split(body, chr(10)) IF len({_WORDS.format("line")}) > 0] AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, place FROM split, range(1, len(words) - 1) AS places(place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place], words[place + 1], words[place + 2]) > 1
),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item, width, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place + step) AS n, list_sort(list(DISTINCT item) FILTER (item IS NOT NULL)) AS ids
    FROM runs JOIN windows USING (run), range(width) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + 3] FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS.format(_LOWER_TEXT)} AS words FROM documents) WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id"""
