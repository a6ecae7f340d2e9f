"""Expected-rows SQL (DuckDB dialect) stating what the access-log jobs return.

Each constant is one complete query over the table ``access_logs``; the
tests run it next to the Spark job and compare the rows.
"""

# The request table: cleaned lines, header/empty skipped, valid 7-field
# lines, one row per distinct (source_file, line).
_REQUESTS = r"""
WITH cleaned AS (
    SELECT source_file, log_date,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM access_logs
), kinds AS (
    SELECT source_file, log_date, line, string_split(line, chr(9)) AS p,
           CASE
               WHEN line = concat_ws(chr(9), 'host', 'logname', 'time', 'method', 'url', 'response', 'bytes') THEN 'header'
               WHEN line = '' THEN 'empty'
               WHEN len(string_split(line, chr(9))) = 7
                    AND regexp_full_match(string_split(line, chr(9))[3], '[0-9]+')
                    AND regexp_full_match(string_split(line, chr(9))[6], '[0-9]{3}')
                    AND regexp_full_match(string_split(line, chr(9))[7], '[0-9]+|-') THEN 'valid'
               ELSE 'invalid'
           END AS kind
    FROM cleaned
), once AS (
    SELECT source_file, line, min(log_date) AS log_date, any_value(p) AS p
    FROM kinds WHERE kind = 'valid' GROUP BY source_file, line
), requests AS (
    SELECT source_file, log_date, lower(p[1]) AS host,
           make_timestamp(CAST(p[3] AS BIGINT) * 1000000) AS ts,
           upper(p[4]) AS method, p[5] AS url, CAST(p[6] AS INTEGER) AS response,
           CASE WHEN p[7] = '-' THEN NULL ELSE CAST(p[7] AS BIGINT) END AS bytes
    FROM once
)
"""

ACCESS_LOG_REQUESTS = _REQUESTS + "SELECT * FROM requests"

REQUESTS_BY_RESPONSE = _REQUESTS + """
SELECT response, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM requests GROUP BY response
"""

TOP_HOSTS = _REQUESTS + """
SELECT host, requests, CAST(position AS INTEGER) AS position FROM (
    SELECT host, count(*) AS requests, row_number() OVER (ORDER BY count(*) DESC, host) AS position
    FROM requests GROUP BY host
) WHERE position <= 10
"""

TOP_URLS = _REQUESTS + """
SELECT url, requests, errors, CAST(position AS INTEGER) AS position FROM (
    SELECT url, count(*) AS requests, count(*) FILTER (WHERE response >= 400) AS errors,
           row_number() OVER (ORDER BY count(*) DESC, url) AS position
    FROM requests GROUP BY url
) WHERE position <= 20
"""

HOURLY_TRAFFIC = _REQUESTS + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM requests GROUP BY 1
"""

HOURLY_REQUESTS_AND_BYTES = _REQUESTS + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM requests GROUP BY 1
"""

DAILY_RESPONSE_CLASSES = _REQUESTS + """
SELECT CAST(ts AS DATE) AS day, substr(CAST(response AS VARCHAR), 1, 1) || 'xx' AS class,
       count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM requests GROUP BY 1, 2
"""

LATE_LOG_LINES = _REQUESTS + """
SELECT log_date, count(*) AS requests,
       count(*) FILTER (WHERE CAST(ts AS DATE) < log_date) AS late,
       count(*) FILTER (WHERE CAST(ts AS DATE) > log_date) AS early
FROM requests GROUP BY log_date
"""

HOST_SESSIONS = _REQUESTS + """
, instants AS (SELECT DISTINCT host, ts FROM requests)
, flagged AS (
    SELECT host, ts,
           CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
                  OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY host ORDER BY ts)) > 1800
                THEN 1 ELSE 0 END AS new_session
    FROM instants
), numbered AS (
    SELECT host, ts, sum(new_session) OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no
    FROM flagged
)
SELECT r.host, min(r.ts) AS session_start, max(r.ts) AS session_end, count(*) AS requests,
       count(DISTINCT r.url) AS urls
FROM requests r JOIN numbered n ON r.host = n.host AND r.ts = n.ts
GROUP BY r.host, n.session_no
"""

LOG_FILE_QUALITY = _REQUESTS + """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'empty') AS empty,
       count(*) FILTER (WHERE kind = 'invalid') AS invalid,
       count(*) FILTER (WHERE kind = 'valid') AS valid,
       count(*) FILTER (WHERE kind = 'valid') - count(DISTINCT CASE WHEN kind = 'valid' THEN line END) AS repeats
FROM kinds GROUP BY source_file
"""

UNION_LOG_DAYS = r"""
WITH cleaned AS (
    SELECT log_date, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM access_logs
)
SELECT log_date, line FROM cleaned
WHERE log_date = DATE '2025-07-01' AND NOT (starts_with(line, 'host') AND contains(line, 'bytes'))
UNION ALL
SELECT log_date, line FROM cleaned
WHERE log_date = DATE '2025-08-01' AND NOT (starts_with(line, 'host') AND contains(line, 'bytes'))
"""

SAME_HOSTS_BOTH_DAYS = r"""
SELECT split_part(line, chr(9), 1) AS host FROM access_logs
WHERE log_date = DATE '2025-07-01' AND split_part(line, chr(9), 1) NOT IN ('host', '')
INTERSECT
SELECT split_part(line, chr(9), 1) AS host FROM access_logs
WHERE log_date = DATE '2025-08-01' AND split_part(line, chr(9), 1) NOT IN ('host', '')
"""

FAILING_HOSTS = _REQUESTS + """
SELECT host, requests, failures, failure_share, CAST(position AS INTEGER) AS position FROM (
    SELECT host, requests, failures, failures / requests AS failure_share,
           row_number() OVER (ORDER BY failures / requests DESC, failures DESC, host) AS position
    FROM (SELECT host, count(*) AS requests, count(*) FILTER (WHERE response >= 400) AS failures
          FROM requests GROUP BY host)
    WHERE requests >= 20
) WHERE position <= 20
"""

UNUSUAL_TRAFFIC_HOURS = _REQUESTS + """
, hours AS (
    SELECT DISTINCT CAST(log_date AS TIMESTAMP) + to_hours(h) AS hour FROM access_logs, range(24) r(h)
), calendar AS (
    SELECT hour, (SELECT count(*) FROM requests WHERE date_trunc('hour', ts) = hour) AS requests FROM hours
), judged AS (
    SELECT a.hour, a.requests, avg(b.requests) AS expected
    FROM calendar a JOIN calendar b ON a.hour - b.hour IN (to_days(7), to_days(14), to_days(21), to_days(28))
    GROUP BY a.hour, a.requests HAVING count(*) >= 2
)
SELECT hour, requests, expected, CASE WHEN requests > expected THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE abs(requests - expected) > 3 * sqrt(greatest(expected, 1))
"""

HOST_RETENTION_WEEKLY = _REQUESTS + """
, weeks AS (SELECT DISTINCT host, CAST(date_trunc('week', ts) AS DATE) AS week FROM requests),
cohorts AS (SELECT host, min(week) AS cohort FROM weeks GROUP BY host),
sizes AS (SELECT cohort, count(*) AS cohort_hosts FROM cohorts GROUP BY cohort)
SELECT cohort AS cohort_week, CAST((week - cohort) / 7 AS INTEGER) AS weeks_later, count(*) AS hosts, cohort_hosts,
       count(*) / cohort_hosts AS share
FROM weeks JOIN cohorts USING (host) JOIN sizes USING (cohort) GROUP BY cohort, week, cohort_hosts
"""

PEAK_CONCURRENT_VISITS = HOST_SESSIONS.replace("SELECT r.host, min(r.ts)", ", visits AS (SELECT r.host, min(r.ts)", 1) + """
), parts AS (
    SELECT CAST(d AS DATE) AS day, greatest(session_start, d) AS a, least(session_end, d + INTERVAL 86399 SECOND) AS b
    FROM (SELECT *, unnest(generate_series(date_trunc('day', session_start), date_trunc('day', session_end), INTERVAL 1 DAY)) AS d FROM visits)
), moments AS (SELECT DISTINCT day, a AS moment FROM parts),
counts AS (
    SELECT m.day, m.moment, count(*) AS n FROM moments m JOIN parts p ON p.day = m.day AND p.a <= m.moment AND p.b >= m.moment GROUP BY m.day, m.moment
)
SELECT day, max(n) AS peak, arg_max(moment, (n, -epoch(moment))) AS peak_at, (SELECT count(*) FROM parts p WHERE p.day = c.day) AS visits
FROM counts c GROUP BY day
"""
