"""Each report checked against its check SQL run by DuckDB."""

from __future__ import annotations

import pytest

from shoplake import jobs
from shoplake.operators import profiles, quality, reports, sequences
from tests.compare import check_against_sql




MORE_CASES = [
    ("revenue_by_last_page", reports.REVENUE_BY_LAST_PAGE_SQL),
    ("serving_reports", reports.DASHBOARD_LINES_SQL),
    ("replay_rejected_clicks", jobs.REPLAY_REJECTED_CLICKS_SQL),
    ("sessionize_clicks", sequences.SESSIONIZE_CLICKS_SQL),
    ("page_transitions", sequences.PAGE_TRANSITIONS_SQL),
    ("sessions_by_channel", sequences.SESSIONS_BY_CHANNEL_SQL),
    ("user_latest_profile", profiles.USER_LATEST_PROFILE_SQL),
    ("transaction_upsert", profiles.TRANSACTION_UPSERT_SQL),
    ("users_change_history", profiles.USERS_CHANGE_HISTORY_SQL),
    ("duplicate_transaction_report", profiles.DUPLICATE_TRANSACTION_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_stateful_report_matches_sql(spark, medium_dir, odd_dir, which, name, sql):
    folder = medium_dir if which == "medium" else odd_dir
    check_against_sql(getattr(jobs, name)(spark, folder), sql, folder)
