"""Expected-rows SQL (DuckDB dialect) stating what the makerspace jobs return.

The prefix rules are written here as the plain nested-loop conditions
(``starts_with``) that the Spark jobs avoid at scale.
"""

_LOOKUP = """
WITH lk AS (
    SELECT postcode, arg_max_null(region, row_no) AS region, arg_max_null(population, row_no) AS population
    FROM postcodes WHERE postcode IS NOT NULL GROUP BY postcode
)
"""

POSTCODE_LOOKUP = _LOOKUP + "SELECT postcode, region FROM lk"

MAKERSPACES_BY_REGION_OUTCODE = _LOOKUP + """
, ms AS (SELECT split_part(postcode, ' ', 1) AS district FROM makerspaces WHERE postcode IS NOT NULL AND postcode <> '')
SELECT CASE WHEN lk.postcode IS NULL THEN 'Unknown' ELSE lk.region END AS region, count(*) AS n
FROM ms LEFT JOIN lk ON ms.district = lk.postcode GROUP BY 1
"""

MAKERSPACES_BY_REGION_PREFIX = _LOOKUP + r"""
, ms AS (SELECT row_number() OVER () AS rid, regexp_replace(coalesce(postcode, ''), '\s+', '', 'g') AS probe FROM makerspaces)
, hits AS (
    SELECT rid, arg_min_null(lk.region, length(lk.postcode)) AS region
    FROM ms JOIN lk ON length(lk.postcode) >= 1 AND starts_with(ms.probe, lk.postcode) GROUP BY rid
)
SELECT CASE WHEN hits.rid IS NULL THEN 'Unknow' ELSE hits.region END AS region, count(*) AS n
FROM ms LEFT JOIN hits ON ms.rid = hits.rid GROUP BY 1
"""

MAKERSPACES_BY_REGION_JOIN = """
SELECT p.region, count(*) AS n
FROM makerspaces m LEFT JOIN postcodes p ON starts_with(m.postcode, coalesce(p.postcode, '') || ' ')
GROUP BY 1
"""

MAKERSPACES_KNOWN_DISTRICT = """
SELECT name, postcode, split_part(postcode, ' ', 1) AS district FROM makerspaces
WHERE postcode IS NOT NULL AND postcode <> ''
  AND split_part(postcode, ' ', 1) IN (SELECT postcode FROM postcodes WHERE postcode IS NOT NULL)
"""

MAKERSPACES_CLEAN = r"""
WITH d AS (SELECT DISTINCT * FROM makerspaces),
c AS (
    SELECT name, try_strptime(submitted_at, '%d/%m/%Y %H:%M:%S') AS submitted,
           upper(regexp_replace(postcode, '\s+', '', 'g')) AS pc,
           regexp_replace(email, '^\s+|\s+$', '', 'g') AS e
    FROM d
)
SELECT name, submitted,
       CASE WHEN pc IS NULL OR pc = '' THEN NULL
            WHEN length(pc) BETWEEN 5 AND 7 THEN left(pc, length(pc) - 3) || ' ' || right(pc, 3)
            ELSE pc END AS postcode_clean,
       CASE WHEN e = '' OR NOT contains(e, '@') THEN NULL ELSE e END AS email
FROM c WHERE pc IS NOT NULL AND pc <> ''
"""

MAKERSPACES_PER_REGION_POPULATION = _LOOKUP + r"""
, lr AS (SELECT * FROM lk WHERE region IS NOT NULL AND region <> '')
, pop AS (SELECT region, CAST(sum(population) AS BIGINT) AS population FROM lr GROUP BY region)
, ms AS (SELECT upper(regexp_replace(postcode, '\s+', '', 'g')) AS c FROM (SELECT DISTINCT * FROM makerspaces))
, md AS (SELECT left(c, length(c) - 3) AS district FROM ms WHERE length(c) - 3 >= 2)
, cnt AS (SELECT lr.region, count(*) AS n FROM md JOIN lr ON md.district = lr.postcode GROUP BY 1)
SELECT pop.region, coalesce(cnt.n, 0) AS makerspaces, pop.population,
       CASE WHEN pop.population IS NULL OR pop.population = 0 THEN NULL
            ELSE coalesce(cnt.n, 0) * 100000.0 / pop.population END AS per_100k
FROM pop LEFT JOIN cnt ON pop.region = cnt.region
"""

POSTCODE_REGION_METHODS = _LOOKUP + r"""
, pc AS (SELECT DISTINCT postcode FROM makerspaces WHERE postcode IS NOT NULL)
, o AS (
    SELECT pc.postcode,
           CASE WHEN pc.postcode = '' THEN NULL WHEN lk.postcode IS NULL THEN 'Unknown' ELSE lk.region END AS by_outcode
    FROM pc LEFT JOIN lk ON split_part(pc.postcode, ' ', 1) = lk.postcode
)
, h AS (
    SELECT pc.postcode, arg_min_null(lk.region, length(lk.postcode)) AS region
    FROM pc JOIN lk ON length(lk.postcode) >= 1
                   AND starts_with(regexp_replace(pc.postcode, '\s+', '', 'g'), lk.postcode)
    GROUP BY pc.postcode
)
, p AS (
    SELECT pc.postcode, CASE WHEN h.postcode IS NULL THEN 'Unknow' ELSE h.region END AS by_prefix
    FROM pc LEFT JOIN h ON pc.postcode = h.postcode
)
, j AS (
    SELECT pc.postcode, coalesce(list_sort(list_distinct(list(p2.region))), []::VARCHAR[]) AS by_join
    FROM pc LEFT JOIN postcodes p2 ON starts_with(pc.postcode, coalesce(p2.postcode, '') || ' ')
    GROUP BY pc.postcode
)
SELECT o.postcode, by_outcode, by_prefix, by_join, by_outcode IS DISTINCT FROM by_prefix AS differs
FROM o JOIN p ON o.postcode = p.postcode JOIN j ON o.postcode = j.postcode
"""

MAKERSPACES_OPENED_BY_YEAR = r"""
SELECT CASE WHEN regexp_full_match(opened, '(0[1-9]|1[0-2])/([0-9]{4})')
            THEN CAST(regexp_extract(opened, '(0[1-9]|1[0-2])/([0-9]{4})', 2) AS INTEGER) END AS year,
       count(*) AS makerspaces,
       count(*) FILTER (WHERE closed IS NULL OR regexp_replace(closed, '^\s+|\s+$', '', 'g') = '') AS still_open
FROM (SELECT DISTINCT * FROM makerspaces)
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MAKERSPACES_PUBLIC_RELEASE = _LOOKUP + r"""
, spaces AS (
    SELECT regexp_replace(upper(postcode), '\s+', '', 'g') AS pc, nullif(size_cluster, '') AS size_cluster, cost_per_month, materials_shop
    FROM (SELECT DISTINCT * FROM makerspaces)
), placed AS (
    SELECT lk.postcode AS district, nullif(lk.region, '') AS region, size_cluster, cost_per_month, materials_shop
    FROM spaces LEFT JOIN lk ON length(pc) >= 5 AND lk.postcode = left(pc, length(pc) - 3)
), near AS (
    SELECT *, district IS NOT NULL AND count(*) OVER (PARTITION BY district, size_cluster) >= 5 AS exact FROM placed
), wide AS (
    SELECT *, count(*) OVER (PARTITION BY region, size_cluster) AS n FROM near WHERE NOT exact
)
SELECT district, region, size_cluster, cost_per_month, materials_shop FROM near WHERE exact
UNION ALL SELECT NULL, region, size_cluster, cost_per_month, materials_shop FROM wide WHERE n >= 5
"""

MAKERSPACE_ACCESS = r"""
WITH d AS (
    SELECT postcode AS district, coalesce(arg_max_null(population, row_no), 0) AS population,
           radians(arg_max_null(latitude, row_no)) AS lat, radians(arg_max_null(longitude, row_no)) AS lon
    FROM postcodes WHERE postcode IS NOT NULL GROUP BY postcode
), ms AS (SELECT upper(regexp_replace(postcode, '\s+', '', 'g')) AS c FROM (SELECT DISTINCT * FROM makerspaces)),
n AS (SELECT left(c, length(c) - 3) AS district, count(*) AS n FROM ms WHERE length(c) >= 5 GROUP BY 1),
near AS (
    SELECT a.district, a.population, b.district AS place, n.n
    FROM d a JOIN d b ON a.district = b.district
         OR 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 20
    JOIN n ON n.district = b.district
), people AS (SELECT place, sum(population) AS people FROM near GROUP BY place)
SELECT d.district, CAST(d.population AS BIGINT) AS population, CAST(coalesce(sum(n), 0) AS BIGINT) AS makerspaces,
       coalesce(sum(100000 * n / people), 0) AS per_100k
FROM d LEFT JOIN near ON near.district = d.district LEFT JOIN people USING (place)
WHERE d.population > 0 GROUP BY d.district, d.population
"""
