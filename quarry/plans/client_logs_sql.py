"""Expected-rows SQL (DuckDB dialect) stating what the client-log jobs return, over the table ``client_logs``."""

_REQUESTS = r"""
WITH cleaned AS (
    SELECT source_file, log_date,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM client_logs
), once AS (
    SELECT source_file, line, min(log_date) AS log_date, string_split(line, chr(9)) AS p FROM cleaned
    WHERE len(string_split(line, chr(9))) = 9
      AND regexp_full_match(string_split(line, chr(9))[3], '[0-9]+')
      AND regexp_full_match(string_split(line, chr(9))[6], '[0-9]{3}')
      AND regexp_full_match(string_split(line, chr(9))[7], '[0-9]+|-')
    GROUP BY source_file, line
), parsed AS (
    SELECT source_file, log_date, lower(p[1]) AS host, make_timestamp(CAST(p[3] AS BIGINT) * 1000000) AS ts,
           upper(p[4]) AS method, p[5] AS url, CAST(p[6] AS INTEGER) AS response, TRY_CAST(p[7] AS BIGINT) AS bytes,
           CASE WHEN p[8] NOT IN ('', '-') THEN p[8] END AS referrer, CASE WHEN p[9] NOT IN ('', '-') THEN p[9] END AS agent
    FROM once
), requests AS (
    SELECT source_file, log_date, host, ts, method, url, response, bytes, referrer,
           CASE WHEN contains(referrer, '://') THEN nullif(regexp_replace(lower(
               regexp_extract(substr(referrer, strpos(referrer, '://') + 3), '^[^/?#:]*')), '^www\.', ''), '') END AS site,
           agent, nullif(trim(string_split(agent, '/')[1]), '') AS client,
           nullif(regexp_extract(substr(agent, nullif(strpos(agent, '/'), 0) + 1), '^[0-9]+'), '') AS version
    FROM parsed
)
"""

CLIENT_REQUESTS = _REQUESTS + "SELECT * FROM requests"

CLIENT_REPORT = _REQUESTS + """
SELECT client, version, count(*) AS requests, count(DISTINCT host) AS hosts, count(*) FILTER (WHERE response >= 400) AS failed,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, min(ts) AS first_seen, max(ts) AS last_seen,
       EXISTS (SELECT 1 FROM requests c WHERE c.client IS NOT DISTINCT FROM r.client AND c.url = '/robots.txt') AS crawler
FROM requests r GROUP BY client, version
"""

BROKEN_LINKS = _REQUESTS + """
, latest AS (SELECT url, max(ts) AS ts FROM requests GROUP BY url)
, gone AS (
    SELECT url FROM requests JOIN latest USING (url, ts) GROUP BY url HAVING bool_and(response = 404)
)
SELECT url, referrer, count(*) AS requests, count(DISTINCT host) AS hosts, max(ts) AS last_followed
FROM requests JOIN gone USING (url) WHERE response = 404 AND referrer IS NOT NULL GROUP BY url, referrer
"""

TRAFFIC_SOURCES = _REQUESTS + """
, flagged AS (
    SELECT *, coalesce(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY host, agent ORDER BY ts)) > 1800, true) AS starts
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY host, agent ORDER BY ts) AS visit FROM flagged
), firsts AS (
    SELECT *, min(ts) OVER (PARTITION BY host, agent, visit) AS first_ts FROM numbered
), visits AS (
    SELECT host, agent, visit, min(site) FILTER (WHERE ts = first_ts) AS source, count(*) AS n FROM firsts GROUP BY host, agent, visit
)
SELECT source, count(*) AS visits, count(DISTINCT (host, coalesce(agent, ''))) AS visitors, CAST(sum(n) AS BIGINT) AS requests,
       count(*) FILTER (WHERE n = 1) AS single_visits
FROM visits GROUP BY source
"""
