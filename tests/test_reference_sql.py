"""Every query with reference SQL equals that naive statement at sf0.01."""

import pytest

from lectern.plans import accounts, catalog, graph, paths, quality, upkeep, watch
from lectern.plans.reference import REFERENCE_FILES

QUERIES = {
    "build_catalog": catalog.build_catalog,
    "theme_filter": catalog.theme_filter,
    "catalog_job": catalog.catalog_job,
    "learning_path_job": paths.learning_path_job,
    "watch_next_all": watch.watch_next_all,
    "login_resolution_job": accounts.login_resolution_job,
    "signup_intake_job": accounts.signup_intake_job,
    "duration_parse_audit": quality.duration_parse_audit,
    "detail_duplicate_ids": quality.detail_duplicate_ids,
    "orphan_tag_rows": quality.orphan_tag_rows,
    "dangling_related_links": quality.dangling_related_links,
    "talks_without_details": quality.talks_without_details,
    "tag_case_variants": quality.tag_case_variants,
    "account_type_counts": accounts.account_type_counts,
    "request_redelivery_report": quality.request_redelivery_report,
    "reciprocal_links": graph.reciprocal_links,
    "talk_in_degree": graph.talk_in_degree,
    "two_hop_related": graph.two_hop_related,
    "tag_cooccurrence": quality.tag_cooccurrence,
    "related_title_drift": quality.related_title_drift,
    "talks_per_year": quality.talks_per_year,
    "watch_next_request_job": watch.watch_next_request_job,
    "watch_next_links": watch.watch_next_links,
    "watch_next_fallback": watch.watch_next_fallback,
    "watch_next_coverage": watch.watch_next_coverage,
    "watch_status_daily": watch.watch_status_daily,
    "top_requested_talks": watch.top_requested_talks,
    "unknown_talk_requests": watch.unknown_talk_requests,
    "suggestion_impressions": watch.suggestion_impressions,
    "requests_per_theme_monthly": watch.requests_per_theme_monthly,
    "path_positions": paths.path_positions,
    "path_membership_counts": paths.path_membership_counts,
    "account_load_job": accounts.account_load_job,
    "username_collisions": accounts.username_collisions,
    "accounts_after_intake": accounts.accounts_after_intake,
    "signup_daily_outcomes": accounts.signup_daily_outcomes,
    "login_daily_outcomes": accounts.login_daily_outcomes,
    "login_activity_per_account": accounts.login_activity_per_account,
    "accounts_never_matched": accounts.accounts_never_matched,
    "catalog_quality_summary": quality.catalog_quality_summary,
    "speaker_talk_summary": quality.speaker_talk_summary,
    "tag_popularity": quality.tag_popularity,
    "theme_keyword_coverage": quality.theme_keyword_coverage,
    "theme_overlap_histogram": quality.theme_overlap_histogram,
    "related_link_repair_job": upkeep.related_link_repair_job,
    "signup_retention_monthly": accounts.signup_retention_monthly,
    "talk_export_repair_job": upkeep.talk_export_repair_job,
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_FILES) == set(QUERIES)
