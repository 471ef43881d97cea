"""Naive DuckDB reference implementations of the reports that can be fully expressed in SQL, used as test oracles."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_BETWEEN_BLANKS = r"'[^\x20\x09-\x0D]+'"
_BETWEEN_MARKS = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

SUFFIX_DEDUP = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
suffixes AS (
    SELECT doc_id, place, data[place:place + 99] AS head
    FROM (SELECT *, unnest(generate_series(1, octet_length(data))) AS place FROM texts)),
repeats AS (
    SELECT *, octet_length(head) = 100 AND row_number() OVER (PARTITION BY head ORDER BY doc_id, place) > 1 AS seen
    FROM suffixes),
covered AS (
    SELECT doc_id, place, hex(head[1:1]) AS digits, bool_or(seen) OVER (w ROWS 99 PRECEDING) AS gone,
        bool_or(seen) OVER (w ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS previous_gone
    FROM repeats
    WINDOW w AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (gone AND previous_gone IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, {_BETWEEN_BLANKS}) AS words FROM documents),
windows AS (
    SELECT doc_id, place, words[place] AS word, words[place:place + 49] AS head
    FROM (SELECT *, unnest(generate_series(1, len(words))) AS place FROM texts)),
repeats AS (SELECT *, len(head) = 50 AND min(doc_id) OVER (PARTITION BY head) < doc_id AS seen FROM windows),
covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM repeats)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""

DECONTAMINATION = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERED}, {_BETWEEN_MARKS}) AS words FROM benchmark),
windows AS (
    SELECT item, words[place:place + 9] AS head
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0)),
texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_BETWEEN_MARKS}) AS words FROM documents),
stretches AS (
    SELECT doc_id, place, words[place:place + size - 1] AS head
    FROM (SELECT *, unnest(generate_series(1, len(words))) AS place FROM texts),
        (SELECT DISTINCT len(head) AS size FROM windows)),
hits AS (SELECT doc_id, item, unnest(range(place, place + len(head))) AS hit FROM stretches JOIN windows USING (head))
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

NEAR_DEDUP = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_BETWEEN_BLANKS}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 2], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 2, 1))) AS place FROM texts WHERE len(words) > 0)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
    min(reached) AS component_id, doc_id = component_id AS kept
FROM reach
GROUP BY doc_id"""
