"""Expected-rows SQL (DuckDB dialect) stating what the word-count jobs return."""

# Tokens of one line: split at single blanks, trailing empty tokens dropped.
_TOKENS = r"""
WITH tokens AS (
    SELECT file, unnest(CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
                             ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word
    FROM text_lines
)
"""

WORD_COUNT = _TOKENS + "SELECT word, count(*) AS count FROM tokens GROUP BY word"

WORD_COUNT_SORTED = _TOKENS + """
SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS position
FROM (SELECT word, count(*) AS count FROM tokens GROUP BY word)
ORDER BY position
"""

WORD_COUNT_PER_FILE = _TOKENS + "SELECT file, word, count(*) AS count FROM tokens GROUP BY file, word"

WORD_COUNT_GROUPED = _TOKENS + "SELECT word, count(*) AS by_group, CAST(sum(1) AS BIGINT) AS by_sum FROM tokens GROUP BY word"

WORD_FREQUENCIES_NORMALIZED = r"""
WITH w AS (SELECT lower(unnest(regexp_extract_all(line, '[\p{L}\p{N}]+'))) AS word FROM text_lines),
c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT word, count, count / sum(count) OVER () AS share FROM c
"""

FILE_KEYWORDS = r"""
WITH w AS (SELECT file, lower(unnest(regexp_extract_all(line, '[\p{L}\p{N}]+'))) AS word FROM text_lines),
c AS (SELECT file, word, count(*) AS count FROM w GROUP BY file, word),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS holders, (SELECT count(DISTINCT file) FROM c) AS files FROM c),
r AS (SELECT file, word, count, round(count * ln(files / holders), 6) AS score FROM s WHERE holders < files)
SELECT file, position, word, count, score
FROM (SELECT *, row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS position FROM r) WHERE position <= 10
"""
