"""Expected-rows SQL (DuckDB dialect) stating what the listing jobs return."""

VALID_LISTINGS = r"""
SELECT mls, regexp_replace(location, '^\s+|\s+$', '', 'g') AS location, price, bedrooms, bathrooms, size,
       price_sq_ft, status
FROM (
    SELECT DISTINCT * FROM listings
    WHERE mls IS NOT NULL AND price IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
      AND size IS NOT NULL AND price > 0 AND size > 0 AND bedrooms >= 0
      AND status IN ('Regular', 'Short Sale', 'Foreclosure')
)
"""

LISTINGS_UPSERT = """
WITH target AS (SELECT DISTINCT * FROM listings WHERE status IS NOT NULL),
     batch AS (SELECT DISTINCT * FROM listings WHERE status IS NULL),
     single AS (SELECT * FROM batch WHERE mls IN (SELECT mls FROM batch GROUP BY mls HAVING count(*) = 1))
SELECT * FROM target WHERE mls NOT IN (SELECT mls FROM single)
UNION ALL
SELECT * FROM single
"""

AVG_PRICE_BY_BEDROOMS = """
SELECT bedrooms, count(*) AS n, sum(price) / count(*) AS avg_price
FROM listings WHERE price IS NOT NULL GROUP BY bedrooms
"""

AVG_PRICE_BY_BEDROOMS_SORTED = """
SELECT bedrooms, avg(price) AS avg_price FROM listings
WHERE price IS NOT NULL AND bedrooms IS NOT NULL GROUP BY bedrooms ORDER BY bedrooms
"""

AVG_PRICE_SQ_FT_BY_LOCATION = """
SELECT location, avg(price_sq_ft) AS avg_price_sq_ft FROM listings GROUP BY location ORDER BY 2 NULLS FIRST
"""

LISTINGS_BY_STATUS = """
SELECT status, count(*) AS n, avg(price) AS avg_price, max(price) AS max_price FROM listings GROUP BY status
"""

RELISTED_LISTINGS = """
SELECT mls, count(*) AS rows, count(DISTINCT price) AS distinct_prices, min(price) AS min_price, max(price) AS max_price
FROM listings GROUP BY mls HAVING count(*) >= 2
"""

UNDERPRICED_LISTINGS = f"""
WITH rated AS (SELECT *, lower(location) AS town, price / size AS rate FROM ({VALID_LISTINGS})),
groups AS (SELECT bedrooms, town, count(*) AS comparables, median(rate) AS median_rate FROM rated GROUP BY bedrooms, town)
SELECT mls, price, bedrooms, size, comparables, rate, median_rate
FROM rated JOIN groups USING (bedrooms, town) WHERE comparables >= 5 AND rate < 0.6 * median_rate
"""
