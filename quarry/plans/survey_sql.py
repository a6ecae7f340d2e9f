"""Expected-rows SQL (DuckDB dialect) stating what the survey jobs return."""

SURVEY_ANSWERS = """
SELECT response_id, any_value(country) AS country, any_value(age_midpoint) AS age_midpoint,
       any_value(occupation) AS occupation, any_value(salary_midpoint) AS salary_midpoint
FROM (SELECT DISTINCT response_id, country, age_midpoint, occupation, salary_midpoint FROM survey_responses)
GROUP BY response_id
"""

SURVEY_BY_COUNTRY = """
SELECT country, occupation, age_midpoint, salary_midpoint FROM survey_responses WHERE country = 'Afghanistan'
"""

OCCUPATION_COUNTS = "SELECT occupation, count(*) AS n FROM survey_responses GROUP BY occupation"

YOUNG_RESPONDENTS = """
SELECT country, occupation, age_midpoint, salary_midpoint FROM survey_responses WHERE age_midpoint < 20
"""

TOP_SALARIES = """
SELECT CAST(row_number() OVER (ORDER BY salary_midpoint DESC NULLS LAST, response_id) AS INTEGER) AS rank,
       response_id, country, occupation, salary_midpoint
FROM survey_responses
ORDER BY salary_midpoint DESC NULLS LAST, response_id LIMIT 20
"""

AVG_SALARY_BY_COUNTRY = """
SELECT country, avg(salary_midpoint) AS avg_salary, count(*) AS answers FROM survey_responses GROUP BY country
"""

AVG_SALARY_BY_COUNTRY_KNOWN = """
SELECT country, avg(salary_midpoint) AS avg_salary, count(*) AS answers
FROM survey_responses WHERE salary_midpoint IS NOT NULL GROUP BY country
"""

SALARY_BUCKETS_TRUNCATED = """
SELECT CAST(trunc(salary_midpoint / 20000) AS INTEGER) * 20000 AS bucket, count(*) AS n
FROM survey_responses GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SALARY_BUCKETS_ROUNDED = """
SELECT CAST(floor(salary_midpoint / 20000 + 0.5) AS BIGINT) * 20000 AS bucket, count(*) AS n
FROM survey_responses GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SURVEY_MISSING_FIELDS = r"""
SELECT CASE WHEN upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) = '' THEN NULL
            ELSE upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) END AS country,
       count(*) AS answers,
       count(*) FILTER (WHERE age_midpoint IS NULL) AS no_age,
       count(*) FILTER (WHERE occupation IS NULL OR occupation = '') AS no_occupation,
       count(*) FILTER (WHERE salary_midpoint IS NULL) AS no_salary
FROM (SELECT DISTINCT * FROM survey_responses)
GROUP BY 1
"""

TECHNOLOGY_USAGE = r"""
WITH items AS (
    SELECT list_distinct(list_filter(list_transform(string_split(coalesce(tech_do, ''), ';'),
               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS used_items,
           list_distinct(list_filter(list_transform(string_split(coalesce(tech_want, ''), ';'),
               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS wanted_items
    FROM survey_responses
), tagged AS (
    SELECT unnest(used_items) AS technology, 1 AS u, 0 AS w FROM items
    UNION ALL
    SELECT unnest(wanted_items) AS technology, 0 AS u, 1 AS w FROM items
)
SELECT technology, CAST(sum(u) AS BIGINT) AS used, CAST(sum(w) AS BIGINT) AS wanted FROM tagged GROUP BY technology
"""

SURVEY_CSV_ROUNDTRIP = """
SELECT response_id, country, age_midpoint, occupation, salary_midpoint FROM survey_responses
"""

SURVEY_QUALITY_COUNTERS = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE salary_midpoint IS NULL) AS missing_salary,
       count(*) FILTER (WHERE country = 'Canada') AS country_answers,
       CAST(sum(coalesce(strlen(collector), 0) + coalesce(strlen(country), 0) + coalesce(strlen(un_subregion), 0)
           + coalesce(strlen(so_region), 0) + coalesce(strlen(age_range), 0) + coalesce(strlen(gender), 0)
           + coalesce(strlen(self_identification), 0) + coalesce(strlen(occupation), 0)
           + coalesce(strlen(occupation_group), 0) + coalesce(strlen(experience_range), 0)
           + coalesce(strlen(salary_range), 0) + coalesce(strlen(tech_do), 0) + coalesce(strlen(tech_want), 0)
           + coalesce(strlen(job_satisfaction), 0)) AS BIGINT) AS text_bytes
FROM survey_responses
"""

SALARY_BY_EXPERIENCE = """
SELECT experience_range, min(experience_midpoint) AS experience_midpoint, count(*) AS answers,
       count(salary_midpoint) AS with_salary, avg(salary_midpoint) AS avg_salary
FROM survey_responses GROUP BY experience_range
ORDER BY 2 NULLS FIRST, 1 NULLS FIRST
"""

TECHNOLOGY_PAIRS = r"""
WITH answers AS (
    SELECT response_id, any_value(tech_do) AS tech_do FROM survey_responses GROUP BY response_id
), items AS (
    SELECT DISTINCT response_id, regexp_replace(item, '^\s+|\s+$', '', 'g') AS technology
    FROM (SELECT response_id, unnest(string_split(tech_do, ';')) AS item FROM answers)
    WHERE regexp_replace(item, '^\s+|\s+$', '', 'g') <> ''
), users AS (SELECT technology, count(*) AS users FROM items GROUP BY technology)
SELECT a.technology AS technology_a, b.technology AS technology_b, count(*) AS "both", ua.users AS users_a, ub.users AS users_b,
       count(*) * (SELECT count(DISTINCT response_id) FROM items) / (ua.users * ub.users) AS lift
FROM items a JOIN items b ON a.response_id = b.response_id AND a.technology < b.technology
JOIN users ua ON ua.technology = a.technology JOIN users ub ON ub.technology = b.technology
GROUP BY a.technology, b.technology, ua.users, ub.users
"""

TECHNOLOGY_SALARY_PREMIUM = r"""
WITH answers AS (
    SELECT response_id, any_value(upper(regexp_replace(country, '^\s+|\s+$', '', 'g'))) AS country, any_value(experience_range) AS experience,
           any_value(salary_midpoint) AS salary, any_value(tech_do) AS tech_do
    FROM survey_responses GROUP BY response_id
), items AS (
    SELECT DISTINCT response_id, country, experience, salary, regexp_replace(item, '^\s+|\s+$', '', 'g') AS technology
    FROM (SELECT *, unnest(string_split(tech_do, ';')) AS item FROM answers)
    WHERE regexp_replace(item, '^\s+|\s+$', '', 'g') <> '' AND country IS NOT NULL AND experience IS NOT NULL AND salary IS NOT NULL
), people AS (SELECT DISTINCT response_id, country, experience, salary FROM items),
technologies AS (SELECT DISTINCT technology, country, experience FROM items),
others AS (
    SELECT t.technology, t.country, t.experience, avg(p.salary) AS others
    FROM technologies t JOIN people p ON p.country = t.country AND p.experience = t.experience
    WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.response_id = p.response_id AND i.technology = t.technology)
    GROUP BY t.technology, t.country, t.experience
)
SELECT technology, count(*) AS users, avg(salary) AS users_salary, avg(others) AS others_salary, avg(salary) / nullif(avg(others), 0) AS ratio
FROM items JOIN others USING (technology, country, experience) GROUP BY technology
"""
