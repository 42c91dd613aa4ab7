"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file is DuckDB SQL over the raw tables registered as
views under their own names, written the obvious way (no pruning, no salting),
so that tests can compare every optimised Spark plan with a naive statement of
the same result.  A statement may read the result of another query by its name.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> reference SQL file that states its result.
REFERENCE_FILES = {
    "build_catalog": "nested_catalog",
    "theme_filter": "on_theme_catalog",
    "catalog_job": "on_theme_catalog",
    "learning_path_job": "theme_paths",
    "watch_next_all": "watch_next_suggestions",
    "login_resolution_job": "login_outcomes",
    "signup_intake_job": "signup_outcomes",
    "duration_parse_audit": "duration_audit",
    "detail_duplicate_ids": "detail_versions",
    "orphan_tag_rows": "orphan_tags",
    "dangling_related_links": "dangling_links",
    "talks_without_details": "unmatched_ids",
    "tag_case_variants": "tag_spellings",
    "account_type_counts": "accounts_per_type",
    "request_redelivery_report": "redelivered_requests",
    "reciprocal_links": "reciprocal_pairs",
    "talk_in_degree": "in_degree",
    "two_hop_related": "two_hop_reach",
    "tag_cooccurrence": "tag_pairs",
    "related_title_drift": "title_drift",
    "talks_per_year": "yearly_talks",
    "watch_next_request_job": "watch_answers",
    "watch_next_links": "link_suggestions",
    "watch_next_fallback": "tag_suggestions",
    "watch_next_coverage": "suggestion_coverage",
    "watch_status_daily": "daily_watch_status",
    "top_requested_talks": "most_requested",
    "unknown_talk_requests": "requests_off_catalog",
    "suggestion_impressions": "impressions",
    "requests_per_theme_monthly": "monthly_theme_requests",
    "path_positions": "path_entries",
    "path_membership_counts": "paths_per_talk",
    "account_load_job": "all_accounts",
    "username_collisions": "colliding_names",
    "accounts_after_intake": "grown_accounts",
    "signup_daily_outcomes": "daily_signups",
    "login_daily_outcomes": "daily_logins",
    "login_activity_per_account": "logins_per_account",
    "accounts_never_matched": "silent_accounts",
    "catalog_quality_summary": "offences",
    "speaker_talk_summary": "talks_per_speaker",
    "tag_popularity": "tag_usage",
    "theme_keyword_coverage": "keyword_usage",
    "theme_overlap_histogram": "keywords_per_talk",
    "related_link_repair_job": "links_to_talks",
    "signup_retention_monthly": "monthly_retention",
    "talk_export_repair_job": "one_details_row",
}


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``, with the statements of the queries whose results it reads."""
    needed: dict[str, str] = {}

    def add(query: str) -> None:
        text = (SQL_DIR / f"{REFERENCE_FILES[query]}.sql").read_text()
        for other in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if other in REFERENCE_FILES and other not in needed:
                add(other)
        needed[query] = text

    add(name)
    own = needed.pop(name)
    if not needed:
        return own
    tables = ",\n".join(f"{query} AS MATERIALIZED (\n{text})" for query, text in needed.items())
    return f"WITH {tables}\nSELECT * FROM (\n{own})"


def all_reference_sql() -> dict:
    return {name: reference_sql(name) for name in REFERENCE_FILES}
