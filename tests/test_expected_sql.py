"""Every job with expected-rows SQL returns the same rows as the SQL (DuckDB) on
the sf0.01 tables and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from quarry.plans import (
    access_logs,
    access_logs_sql,
    airports,
    airports_sql,
    client_logs,
    client_logs_sql,
    listings,
    listings_sql,
    makerspace_access,
    makerspace_release,
    makerspaces,
    makerspaces_sql,
    numbers,
    numbers_sql,
    survey,
    survey_sql,
    technologies,
    traffic_trends,
    words,
    words_sql,
)
from rows import diff, duck, duck_rows, same_multiset, spark_rows

CASES = [
    (access_logs.access_log_requests, access_logs_sql.ACCESS_LOG_REQUESTS),
    (access_logs.requests_by_response, access_logs_sql.REQUESTS_BY_RESPONSE),
    (access_logs.top_hosts, access_logs_sql.TOP_HOSTS),
    (access_logs.top_urls, access_logs_sql.TOP_URLS),
    (access_logs.hourly_traffic, access_logs_sql.HOURLY_TRAFFIC),
    (access_logs.daily_response_classes, access_logs_sql.DAILY_RESPONSE_CLASSES),
    (access_logs.late_log_lines, access_logs_sql.LATE_LOG_LINES),
    (access_logs.host_sessions, access_logs_sql.HOST_SESSIONS),
    (access_logs.log_file_quality, access_logs_sql.LOG_FILE_QUALITY),
    (access_logs.union_log_days, access_logs_sql.UNION_LOG_DAYS),
    (access_logs.same_hosts_both_days, access_logs_sql.SAME_HOSTS_BOTH_DAYS),
    (access_logs.failing_hosts, access_logs_sql.FAILING_HOSTS),
    (client_logs.client_requests, client_logs_sql.CLIENT_REQUESTS),
    (client_logs.client_report, client_logs_sql.CLIENT_REPORT),
    (client_logs.broken_links, client_logs_sql.BROKEN_LINKS),
    (client_logs.traffic_sources, client_logs_sql.TRAFFIC_SOURCES),
    (airports.airports, airports_sql.AIRPORTS),
    (airports.airports_first_by_id, airports_sql.AIRPORTS_FIRST_BY_ID),
    (airports.airports_in_usa, airports_sql.AIRPORTS_IN_USA),
    (airports.text_sink_roundtrip, airports_sql.US_AIRPORT_TEXT_LINES),
    (airports.airports_by_latitude, airports_sql.AIRPORTS_BY_LATITUDE),
    (airports.airports_not_in_usa, airports_sql.AIRPORTS_NOT_IN_USA),
    (airports.airports_uppercase_country, airports_sql.AIRPORTS_UPPERCASE_COUNTRY),
    (airports.airports_by_country, airports_sql.AIRPORTS_BY_COUNTRY),
    (airports.airport_counts_by_country, airports_sql.AIRPORT_COUNTS_BY_COUNTRY),
    (airports.country_join_inner, airports_sql.COUNTRY_JOIN_INNER),
    (airports.country_join_left, airports_sql.COUNTRY_JOIN_LEFT),
    (airports.country_join_right, airports_sql.COUNTRY_JOIN_RIGHT),
    (airports.country_join_full, airports_sql.COUNTRY_JOIN_FULL),
    (survey.survey_answers, survey_sql.SURVEY_ANSWERS),
    (survey.survey_by_country, survey_sql.SURVEY_BY_COUNTRY),
    (survey.occupation_counts, survey_sql.OCCUPATION_COUNTS),
    (survey.young_respondents, survey_sql.YOUNG_RESPONDENTS),
    (survey.top_salaries, survey_sql.TOP_SALARIES),
    (survey.avg_salary_by_country, survey_sql.AVG_SALARY_BY_COUNTRY),
    (survey.avg_salary_by_country_known, survey_sql.AVG_SALARY_BY_COUNTRY_KNOWN),
    (survey.salary_buckets_truncated, survey_sql.SALARY_BUCKETS_TRUNCATED),
    (survey.salary_buckets_rounded, survey_sql.SALARY_BUCKETS_ROUNDED),
    (survey.survey_missing_fields, survey_sql.SURVEY_MISSING_FIELDS),
    (survey.technology_usage, survey_sql.TECHNOLOGY_USAGE),
    (survey.survey_csv_roundtrip, survey_sql.SURVEY_CSV_ROUNDTRIP),
    (survey.survey_quality_counters, survey_sql.SURVEY_QUALITY_COUNTERS),
    (survey.salary_by_experience, survey_sql.SALARY_BY_EXPERIENCE),
    (listings.valid_listings, listings_sql.VALID_LISTINGS),
    (listings.listings_upsert, listings_sql.LISTINGS_UPSERT),
    (listings.avg_price_by_bedrooms, listings_sql.AVG_PRICE_BY_BEDROOMS),
    (listings.avg_price_by_bedrooms_sorted, listings_sql.AVG_PRICE_BY_BEDROOMS_SORTED),
    (listings.avg_price_sq_ft_by_location, listings_sql.AVG_PRICE_SQ_FT_BY_LOCATION),
    (listings.listings_by_status, listings_sql.LISTINGS_BY_STATUS),
    (listings.relisted_listings, listings_sql.RELISTED_LISTINGS),
    (makerspaces.postcode_lookup, makerspaces_sql.POSTCODE_LOOKUP),
    (makerspaces.makerspaces_by_region_outcode, makerspaces_sql.MAKERSPACES_BY_REGION_OUTCODE),
    (makerspaces.makerspaces_by_region_prefix, makerspaces_sql.MAKERSPACES_BY_REGION_PREFIX),
    (makerspaces.makerspaces_by_region_join, makerspaces_sql.MAKERSPACES_BY_REGION_JOIN),
    (makerspaces.makerspaces_known_district, makerspaces_sql.MAKERSPACES_KNOWN_DISTRICT),
    (makerspaces.makerspaces_clean, makerspaces_sql.MAKERSPACES_CLEAN),
    (makerspaces.makerspaces_per_region_population, makerspaces_sql.MAKERSPACES_PER_REGION_POPULATION),
    (makerspaces.postcode_region_methods, makerspaces_sql.POSTCODE_REGION_METHODS),
    (makerspaces.makerspaces_opened_by_year, makerspaces_sql.MAKERSPACES_OPENED_BY_YEAR),
    (words.word_count, words_sql.WORD_COUNT),
    (words.word_count_sorted, words_sql.WORD_COUNT_SORTED),
    (words.word_count_per_file, words_sql.WORD_COUNT_PER_FILE),
    (words.word_count_grouped, words_sql.WORD_COUNT_GROUPED),
    (words.word_frequencies_normalized, words_sql.WORD_FREQUENCIES_NORMALIZED),
    (numbers.sum_of_numbers, numbers_sql.SUM_OF_NUMBERS),
    (numbers.number_summary, numbers_sql.NUMBER_SUMMARY),
    (numbers.numbers_count_and_product, numbers_sql.NUMBERS_COUNT_AND_PRODUCT),
    (traffic_trends.unusual_traffic_hours, access_logs_sql.UNUSUAL_TRAFFIC_HOURS),
    (traffic_trends.host_retention_weekly, access_logs_sql.HOST_RETENTION_WEEKLY),
    (traffic_trends.peak_concurrent_visits, access_logs_sql.PEAK_CONCURRENT_VISITS),
    (technologies.technology_salary_premium, survey_sql.TECHNOLOGY_SALARY_PREMIUM),
    (makerspace_access.makerspace_access, makerspaces_sql.MAKERSPACE_ACCESS),
    (listings.underpriced_listings, listings_sql.UNDERPRICED_LISTINGS),
    (technologies.technology_pairs, survey_sql.TECHNOLOGY_PAIRS),
    (makerspace_release.makerspaces_public_release, makerspaces_sql.MAKERSPACES_PUBLIC_RELEASE),
    (words.file_keywords, words_sql.FILE_KEYWORDS),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_expected_sql(spark, folder_name, job, sql):
    from rows import data_root
    import os

    folder = os.path.join(data_root(), folder_name)
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert same_multiset(got, want), diff(got, want)
