"""DuckDB SQL reference queries for the corpus jobs expressible in SQL, using all-pairs matching."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all(lower({}), '[^\pZ\x09-\x0d\x1c-\x1f\x85]+')"

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, payload_bytes, payload_digest,
       if(response = page_id, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads"""

REMOVE_REPEATED_LINES = f"""
WITH lines AS MATERIALIZED (
    SELECT *, list_distinct({_WORDS.format('line')}) AS words,
           row_number() OVER (ORDER BY doc_id, line_no) AS place
    FROM (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts)))::INTEGER AS line_no
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))),
uses AS MATERIALIZED (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
repeated AS (
    SELECT DISTINCT a.place, true AS removed
    FROM (SELECT *, unnest(range(size * 4 // 5, size * 5 // 4 + 1)) AS fitting FROM uses) a
    JOIN uses b ON a.word = b.word AND a.fitting = b.size AND b.place < a.place
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*)))
SELECT doc_id,
       if(count(line) = 0, NULL, coalesce(
           string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '')) AS text,
       count(removed)::INTEGER AS n_removed_lines,
       coalesce(list(line_no ORDER BY line_no) FILTER (removed), []) AS removed_lines
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN repeated USING (place)
GROUP BY doc_id"""

JOIN_SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: hash(words[i + 1:i + 5]))) AS shingles
    FROM (SELECT doc_id, {_WORDS.format('text')} AS words FROM documents) WHERE len(words) > 0),
uses AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM uses a JOIN uses b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, min(other) AS class_id, count(*) AS class_size,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       min(other) < doc_id AS is_duplicate
FROM reached GROUP BY doc_id"""

_ASCII_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

FIND_NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 4], ' ')
        FOR i IN range(greatest(len(words) - 3, sign(len(words))))]) AS shingles
    FROM (SELECT doc_id, {_ASCII_WORDS.format(_ASCII_LOWER)} AS words FROM documents)),
uses AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM uses a JOIN uses b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)"""

AUDIT_FILTER_ORDERS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           {_ASCII_WORDS.format('body')} AS words
    FROM documents),
judged AS (
    SELECT part, quality = 1 AS is_good, toxic = 1 AS is_toxic,
           if(len(words) < 100, 'A', '')
           || if(100 * len(list_distinct(words)) < 80 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, filter_order[:step - 1], '') != failed AS is_gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) numbers(step)
    WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INTEGER AS step,
       sum(if(is_gone OR fails, 0, n))::BIGINT AS kept,
       sum(if(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
       sum(if(fails AND is_gone, n, 0))::BIGINT AS redundant,
       sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(fails AND NOT is_gone AND is_good, n, 0))::BIGINT AS good_lost,
       sum(if(fails AND NOT is_gone AND is_toxic, n, 0))::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps GROUP BY part, filter_order, step, letter"""

# Forward dynamic programming, one row per step. The state is the first letter of the last repaired
# turn's role.
REPORT_CONVERSATION_REPAIRS = r"""
WITH RECURSIVE placed AS (
    SELECT conv_id, turn, role, text, coalesce(role[1], '') AS initial,
           regexp_extract(coalesce(text, ''), '([^\x20\x09-\x0D])[\x20\x09-\x0D]*$', 1) AS mark,
           row_number() OVER (PARTITION BY conv_id
               ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS place
    FROM conversations),
judged AS MATERIALIZED (
    SELECT *, lag(initial) OVER (PARTITION BY conv_id ORDER BY place) || initial AS pair,
           CASE WHEN mark = '' THEN 'blank'
                WHEN place > min(place) OVER (PARTITION BY conv_id, role, text) THEN 'duplicate'
                WHEN mark NOT IN ('.', '!', '?') THEN 'truncated' ELSE 'none' END AS fault
    FROM placed),
insertions(state, inserted, reached) AS (
    VALUES ('', []::VARCHAR[], ''), ('s', [], 's'), ('u', [], 'u'), ('a', [], 'a'),
           ('', ['user:'], 'u'), ('s', ['user:'], 'u'), ('a', ['user:'], 'u'),
           ('u', ['assistant:'], 'a'), ('s', ['user:', 'assistant:'], 'a')),
best(conv_id, place, state, script) AS (
    SELECT DISTINCT conv_id, 0::BIGINT, '', {cost: 0::BIGINT, audit: '', lines: []::VARCHAR[]}
    FROM judged
    UNION ALL
    SELECT conv_id, place, if(edit = 'D', reached, given[1]), min({
        cost: script.cost + 5 * len(inserted) + price + if(edit != 'D' AND fault != 'none', 5, 0),
        audit: script.audit || repeat('I', len(inserted)) || edit,
        lines: script.lines || inserted || if(edit = 'D', [], [given || ':' || text])})
    FROM (SELECT judged.*, script, inserted, reached, edit, price,
                 if(reached = 'u', 'assistant', 'user') AS due, if(edit = 'K', role, due) AS given
          FROM best JOIN insertions USING (state)
          JOIN judged ON judged.conv_id = best.conv_id AND judged.place = best.place + 1,
          (VALUES ('D', 2), ('K', 0), ('R', 1)) edits(edit, price))
    WHERE edit = 'D' OR fault IN ('none', 'truncated')
          AND (given[1] = due[1] OR given[1] = 's' AND reached = '')
    GROUP BY ALL),
counts AS (
    SELECT conv_id, max(place) AS place,
           coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0) AS gaps,
           count(*) FILTER (fault = 'blank') AS blank,
           count(*) FILTER (fault = 'duplicate') AS duplicate,
           count(*) FILTER (fault = 'truncated') AS truncated,
           count(*) FILTER (pair NOT IN ('su', 'ua', 'au')) AS illegal
    FROM judged GROUP BY conv_id),
finished AS (
    SELECT conv_id, gaps, blank, duplicate, truncated, illegal, min({
        cost: script.cost + 5 * len(inserted),
        audit: script.audit || repeat('I', len(inserted)),
        lines: script.lines || inserted}) AS repair
    FROM counts JOIN best USING (conv_id, place) JOIN insertions USING (state)
    WHERE reached IN ('', 'a') GROUP BY ALL)
SELECT * EXCLUDE (repair), repair.cost AS cost, repair.audit AS audit,
       sha256(coalesce(array_to_string(repair.lines, chr(10)), '')) AS repaired_sha256
FROM finished"""
