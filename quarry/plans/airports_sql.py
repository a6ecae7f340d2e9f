"""Expected-rows SQL (DuckDB dialect) stating what the airport jobs return.

Fields are cut at commas outside double quotes by masking the commas of
every quoted stretch (the even-numbered pieces between quote marks), cutting
at the remaining commas and restoring the masked ones.
"""

# Per line: ``q`` the fields with their quotes, ``f`` the fields without
# enclosing quotes.
_FIELDS = r"""
WITH cut AS (
    SELECT line,
           list_transform(
               string_split(
                   array_to_string(list_transform(string_split(line, '"'),
                       lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '"'),
                   ','),
               lambda x: replace(x, chr(1), ',')) AS q
    FROM airport_lines
), fields AS (
    SELECT line, q, list_transform(q, lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f FROM cut
)
"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"

_AIRPORTS = _FIELDS + r"""
, distinct_lines AS (SELECT DISTINCT line, f FROM fields)
, valued AS (
    SELECT line, list_transform(f, lambda x: CASE WHEN x = '\N' OR x = '' THEN NULL ELSE x END) AS v
    FROM distinct_lines WHERE len(f) = 12
), valid AS (
    SELECT * FROM valued
    WHERE v[1] IS NOT NULL AND regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL
      AND (v[7] IS NULL OR regexp_full_match(v[7], 'DEC'))
      AND (v[8] IS NULL OR regexp_full_match(v[8], 'DEC'))
      AND (v[9] IS NULL OR regexp_full_match(v[9], 'DEC'))
      AND (v[10] IS NULL OR regexp_full_match(v[10], 'DEC'))
), typed AS (
    SELECT CAST(v[1] AS BIGINT) AS id, v[2] AS name, v[3] AS city, v[4] AS country, v[5] AS iata, v[6] AS icao,
           CAST(v[7] AS DOUBLE) AS latitude, CAST(v[8] AS DOUBLE) AS longitude,
           CAST(trunc(CAST(v[9] AS DOUBLE)) AS INTEGER) AS altitude, CAST(v[10] AS DOUBLE) AS timezone,
           v[11] AS dst, v[12] AS tz_name
    FROM valid
), airports AS (
    SELECT * FROM typed WHERE id IN (SELECT id FROM typed GROUP BY id HAVING count(*) = 1)
)
""".replace("DEC", _DECIMAL)

AIRPORTS = _AIRPORTS + "SELECT * FROM airports"

AIRPORTS_FIRST_BY_ID = _AIRPORTS + "SELECT id, name, city, country FROM airports ORDER BY id LIMIT 3"

AIRPORTS_IN_USA = _FIELDS + "SELECT f[2] AS name, f[3] AS city FROM fields WHERE len(f) >= 4 AND f[4] = 'United States'"

US_AIRPORT_TEXT_LINES = _FIELDS + (
    "SELECT concat_ws(', ', f[2], f[3]) AS value FROM fields WHERE len(f) >= 4 AND f[4] = 'United States'"
)

AIRPORTS_BY_LATITUDE = _FIELDS + r"""
SELECT regexp_replace(q[2], '^"(.*)"$', '\1') AS name, q[7] AS latitude FROM fields
WHERE regexp_full_match(q[7], 'DEC') AND CAST(q[7] AS FLOAT) > CAST(40 AS FLOAT)
""".replace("DEC", _DECIMAL)

AIRPORTS_NOT_IN_USA = _FIELDS + (
    "SELECT f[2] AS name, f[4] AS country FROM fields WHERE len(f) >= 4 AND f[4] <> 'United States'"
)

AIRPORTS_UPPERCASE_COUNTRY = _FIELDS + "SELECT f[2] AS name, upper(f[4]) AS country FROM fields WHERE len(f) >= 4"

AIRPORTS_BY_COUNTRY = _FIELDS + """
SELECT f[4] AS country, list_sort(list(f[2])) AS names FROM fields WHERE len(f) >= 4 GROUP BY f[4]
"""

AIRPORT_COUNTS_BY_COUNTRY = _FIELDS + r"""
SELECT upper(regexp_replace(f[4], '^\s+|\s+$', '', 'g')) AS country, count(DISTINCT CAST(f[1] AS BIGINT)) AS airports
FROM fields
WHERE len(f) = 12 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
GROUP BY 1
"""

_COUNTRY_SIDES = _FIELDS + """
, a AS (SELECT f[4] AS country, count(*) AS airports FROM fields WHERE len(f) >= 4 GROUP BY 1)
, s AS (SELECT country, count(*) AS answers FROM survey_responses WHERE country IS NOT NULL GROUP BY 1)
"""

COUNTRY_JOIN_INNER = _COUNTRY_SIDES + "SELECT a.country, airports, answers FROM a JOIN s ON a.country = s.country"

COUNTRY_JOIN_LEFT = _COUNTRY_SIDES + "SELECT a.country, airports, answers FROM a LEFT JOIN s ON a.country = s.country"

COUNTRY_JOIN_RIGHT = _COUNTRY_SIDES + "SELECT s.country, airports, answers FROM a RIGHT JOIN s ON a.country = s.country"

COUNTRY_JOIN_FULL = _COUNTRY_SIDES + """
SELECT coalesce(a.country, s.country) AS country, airports, answers FROM a FULL JOIN s ON a.country = s.country
"""
