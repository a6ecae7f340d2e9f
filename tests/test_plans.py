"""Physical plans: no nested-loop or cartesian joins anywhere, top-k reports
planned as per-task top-k, lookups broadcast, filters and columns pushed into
the Parquet scan."""

from __future__ import annotations

import pytest

from quarry.plans import access_logs, airports, listings, makerspaces, numbers, survey, words

JOBS = [
    access_logs.access_log_requests, access_logs.requests_by_response, access_logs.top_hosts, access_logs.top_urls,
    access_logs.hourly_traffic, access_logs.daily_response_classes, access_logs.late_log_lines,
    access_logs.log_file_quality, access_logs.union_log_days, access_logs.same_hosts_both_days,
    access_logs.failing_hosts, access_logs.distinct_hosts_approx,
    airports.airports, airports.airports_in_usa, airports.airports_by_latitude, airports.airports_by_country,
    airports.airport_counts_by_country, airports.airports_first_by_id, airports.country_join_inner,
    airports.country_join_full,
    survey.survey_answers, survey.top_salaries, survey.survey_missing_fields, survey.technology_usage,
    survey.median_salary_by_country_approx, survey.salary_buckets_rounded,
    listings.valid_listings, listings.listings_upsert, listings.relisted_listings,
    makerspaces.postcode_lookup, makerspaces.makerspaces_by_region_outcode, makerspaces.makerspaces_by_region_prefix,
    makerspaces.makerspaces_by_region_join, makerspaces.makerspaces_known_district,
    makerspaces.makerspaces_per_region_population, makerspaces.postcode_region_methods,
    words.word_count, words.word_count_per_file, words.word_count_grouped, words.distinct_words_approx,
    numbers.sum_of_numbers, numbers.number_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_nested_loop_or_cartesian_join(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [access_logs.top_hosts, access_logs.top_urls, survey.top_salaries,
                                 airports.airports_first_by_id, access_logs.failing_hosts])
def test_top_k_is_a_per_task_top_k(spark, sf0001, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, sf0001))


@pytest.mark.parametrize("job", [makerspaces.makerspaces_by_region_outcode, makerspaces.makerspaces_by_region_prefix,
                                 makerspaces.makerspaces_by_region_join, makerspaces.makerspaces_known_district])
def test_lookups_are_broadcast(spark, sf0001, job):
    assert "BroadcastHashJoin" in _plan(job(spark, sf0001))


def test_day_filter_and_columns_reach_the_scan(spark, sf0001):
    df = access_logs.union_log_days(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(log_date), EqualTo(log_date," in plan
    assert "ReadSchema: struct<log_date:date,line:string>" in plan


def test_word_count_uses_partial_aggregation(spark, sf0001):
    plan = _plan(words.word_count(spark, sf0001))
    assert "partial_count" in plan
