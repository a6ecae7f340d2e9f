"""Expected-rows SQL (DuckDB dialect) stating what the number jobs return."""

_TOKENS = r"""
WITH lines AS (SELECT row_number() OVER () AS rid, line FROM number_lines),
tokens AS (
    SELECT rid, unnest(list_filter(regexp_split_to_array(line, '[ \t]+'), lambda x: x <> '')) AS tok FROM lines
),
typed AS (
    SELECT rid, tok, regexp_full_match(tok, '[+-]?[0-9]{1,18}') AS ok FROM tokens
),
ints AS (SELECT rid, CAST(tok AS BIGINT) AS v FROM typed WHERE ok)
"""

SUM_OF_NUMBERS = _TOKENS + """
SELECT CAST(coalesce((SELECT sum(v) FROM ints), 0) AS BIGINT) AS total,
       (SELECT count(*) FROM ints) AS numbers,
       (SELECT count(*) FROM typed WHERE NOT ok) AS invalid_tokens
"""

NUMBER_SUMMARY = _TOKENS + """
SELECT count(v) AS numbers, CAST(coalesce(sum(v), 0) AS BIGINT) AS total, min(v) AS smallest, max(v) AS largest,
       count(DISTINCT v) AS distinct_numbers, count(DISTINCT rid) AS lines_with_numbers
FROM ints
"""

NUMBERS_COUNT_AND_PRODUCT = _TOKENS + """
SELECT count(*) AS numbers,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN count(*) FILTER (WHERE v = 0) > 0 THEN 0.0
            ELSE product(CAST(v AS DOUBLE)) END AS product
FROM ints
"""
