"""Tests that every query with a SQL equivalent returns the same columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook import analytics, jobs, plans, privacy, quality, streaming, trace
from rollbook.analytics import sql as analytics_sql
from rollbook.jobs import sql as jobs_sql
from rollbook.plans import sql as plans_sql
from rollbook.privacy import sql as privacy_sql
from rollbook.quality import sql as quality_sql
from rollbook.streaming import sql as streaming_sql
from rollbook.trace import sql as trace_sql
from tests.support import assert_matches_sql, paths_of_large_tables

STATEMENTS = {
    plans.directory_extract: plans_sql.DIRECTORY_EXTRACT,
    plans.directory_extract_main_term_only: plans_sql.DIRECTORY_EXTRACT_MAIN_TERM_ONLY,
    plans.term_bounds: plans_sql.TERM_BOUNDS,
    plans.current_entry: plans_sql.CURRENT_ENTRY,
    plans.active_cohort: plans_sql.ACTIVE_COHORT,
    plans.display_name_and_age: plans_sql.DISPLAY_NAME_AND_AGE,
    plans.preferred_address: plans_sql.PREFERRED_ADDRESS,
    plans.best_phone: plans_sql.BEST_PHONE,
    plans.valid_programs: plans_sql.VALID_PROGRAMS,
    plans.program_ranking: plans_sql.PROGRAM_RANKING,
    plans.best_program: plans_sql.BEST_PROGRAM,
    plans.releasable: plans_sql.RELEASABLE,
    quality.source_key_check: quality_sql.SOURCE_KEY_CHECK,
    quality.source_reference_check: quality_sql.SOURCE_REFERENCE_CHECK,
    quality.code_value_profile: quality_sql.CODE_VALUE_PROFILE,
    quality.history_list_check: quality_sql.HISTORY_LIST_CHECK,
    quality.rejected_programs: quality_sql.REJECTED_PROGRAMS,
    quality.phone_priority_impact: quality_sql.PHONE_PRIORITY_IMPACT,
    quality.contact_gaps: quality_sql.CONTACT_GAPS,
    analytics.term_headcount: analytics_sql.TERM_HEADCOUNT,
    analytics.noncredit_term_attribution: analytics_sql.NONCREDIT_TERM_ATTRIBUTION,
    analytics.term_age_profile: analytics_sql.TERM_AGE_PROFILE,
    analytics.census_cohort: analytics_sql.CENSUS_COHORT,
    analytics.daily_term_headcount: analytics_sql.DAILY_TERM_HEADCOUNT,
    analytics.status_transitions: analytics_sql.STATUS_TRANSITIONS,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.enrolment_spells: analytics_sql.ENROLMENT_SPELLS,
    analytics.approx_frequent_phones: analytics_sql.FREQUENT_PHONES,
    analytics.release_diff: analytics_sql.RELEASE_DIFF,
    analytics.household_mailing_list: analytics_sql.HOUSEHOLD_MAILING_LIST,
    analytics.directory_geography: analytics_sql.DIRECTORY_GEOGRAPHY,
    analytics.program_term_population: analytics_sql.PROGRAM_TERM_POPULATION,
    analytics.program_switches: analytics_sql.PROGRAM_SWITCHES,
    analytics.concurrent_programs: analytics_sql.CONCURRENT_PROGRAMS,
    privacy.suppression_funnel: privacy_sql.SUPPRESSION_FUNNEL,
    privacy.withheld_log: privacy_sql.WITHHELD_LOG,
    privacy.coming_of_age: privacy_sql.COMING_OF_AGE,
    privacy.disclosure_log: privacy_sql.DISCLOSURE_LOG,
    privacy.opt_out_periods: privacy_sql.OPT_OUT_PERIODS,
    privacy.missed_opt_outs: privacy_sql.MISSED_OPT_OUTS,
    privacy.reidentification_risk: privacy_sql.REIDENTIFICATION_RISK,
    privacy.program_counts_masked: privacy_sql.PROGRAM_COUNTS_MASKED,
    privacy.directory_policy_impact: privacy_sql.DIRECTORY_POLICY_IMPACT,
    privacy.deidentified_release: privacy_sql.DEIDENTIFIED_RELEASE,
    privacy.release_recall: privacy_sql.RELEASE_RECALL,
    privacy.shared_contact_leaks: privacy_sql.SHARED_CONTACT_LEAKS,
    jobs.directory_export_csv: jobs_sql.NUMBERED_DIRECTORY,
    jobs.directory_request_batch: jobs_sql.DIRECTORY_REQUEST_BATCH,
    jobs.directory_term_backfill: jobs_sql.DIRECTORY_TERM_BACKFILL,
    jobs.directory_refresh: jobs_sql.DIRECTORY_REFRESH,
    jobs.enrolment_load: jobs_sql.ENROLMENT_LOAD,
    jobs.person_merge: jobs_sql.PERSON_MERGE,
    jobs.deleted_person_purge: jobs_sql.DELETED_PERSON_PURGE,
    jobs.student_record_nested: jobs_sql.STUDENT_RECORD_NESTED,
    streaming.stream_active_cohort: streaming_sql.COHORT_ENROLMENT_COUNTS,
    streaming.stream_latest_status: streaming_sql.LATEST_STATUS,
    streaming.stream_status_counts: streaming_sql.DAILY_STATUS_COUNTS,
    streaming.stream_registration_sessions: streaming_sql.REGISTRATION_SESSIONS,
    streaming.stream_suppression_list: streaming_sql.SUPPRESSION_LIST,
    streaming.stream_change_lag: streaming_sql.WEEKLY_CHANGE_LAG,
    streaming.stream_request_answers: streaming_sql.REQUEST_REGISTER,
    jobs.directory_export_parquet: plans_sql.DIRECTORY_EXTRACT,
}

TRACE_STATEMENTS = {
    getattr(trace, view): getattr(trace_sql, view.upper()) for view in trace.__all__
}


def run_comparisons_in_parallel(request, spark, input_dir) -> dict:
    """Run the SQL comparisons concurrently for all selected tests that use the calling fixture."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def compare(query):
        assert_matches_sql(
            query(spark, input_dir), input_dir, (STATEMENTS | TRACE_STATEMENTS)[query]
        )

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_comparisons_in_parallel(request, spark, sample)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    with paths_of_large_tables(spark):
        return run_comparisons_in_parallel(request, spark, awkward)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql_on_sample_data(on_sample, query):
    on_sample[query].result()


@pytest.mark.parametrize("query", STATEMENTS | TRACE_STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_hot_keys(on_awkward, query):
    on_awkward[query].result()
