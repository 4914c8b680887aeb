"""Boundary tests for business rules, with explicit expected values."""

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reeltrace.functions.layout import result_name
from reeltrace.functions.sql import literal, literals
from reeltrace.functions.text import content_id, parse_day_key
from reeltrace.functions.urls import fallback_url
from reeltrace.operators import calendar, creatives, downloads, tasks, worklists
from reeltrace.schemas import (
    CREATIVE_DAYS,
    FEED_FILES,
    FETCH_RESPONSES,
    INPUT_DAYS,
    RETURN_DAYS,
    TASK_MESSAGES,
    URL_LEDGER,
)
from reeltrace.settings import MatchRule, Scope, Settings
from tests.model import md5
from tests.snapshots import TODAY, days_ago, message, response, url_row


@pytest.mark.parametrize(
    ("rule", "value", "expected"),
    [
        (content_id, md5(b"abc"), "90015098-3cd2-4fb0-d696-3f7d28e17f72"),
        (result_name, "url_1-1.csv.gz", "url_1-1_result.csv.gz"),
        (result_name, "nodot", "nodot_result"),
        (fallback_url, "h.example/a.mp4?x=1", "h.example/a.mp4"),
        (fallback_url, "h.example/a.flv?r=/b.mp4?y=2", "h.example/a.flv?r=/b.mp4"),
        (fallback_url, "h.example/a.bin?x=1", "h.example/a.bin"),
        (fallback_url, "h.example/?x=1", None),
        (parse_day_key, "20240229", date(2024, 2, 29)),
        (parse_day_key, "20230229", None),
        (parse_day_key, "20240229\n", None),
        (parse_day_key, "00000101", None),
    ],
)
def test_row_level_rule(spark, rule, value, expected):
    assert spark.sql(f"SELECT {rule(literal(value))}").first()[0] == expected


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text()
        | st.sampled_from(["${spark.master}", "\\'", "a'b\\", "\\u0041", "\\%"]),
        min_size=1,
    )
)
def test_sql_literals_round_trip_arbitrary_text(spark, texts):
    assert spark.sql(f"SELECT array({literals(texts)})").first()[0] == texts


def test_settings_override_only_specified_keys():
    overridden = Settings.from_mapping({"match": {"entry_percent": 40}})
    assert overridden == Settings(match=MatchRule(22, 40))
    with pytest.raises(TypeError):
        Settings.from_mapping({"match": {"percent": 40}})


def test_empty_ledgers_schedule_full_date_ranges(spark):
    ledgers = (table.empty(spark) for table in (INPUT_DAYS, RETURN_DAYS, CREATIVE_DAYS))
    due = (
        calendar.work_calendar(*ledgers, date(2016, 10, 10))
        .orderBy("run_order")
        .collect()
    )
    order = {
        name: [f"{row.due_day:%m%d}" for row in due if row.ledger == name]
        for name in {row.ledger for row in due}
    }
    assert order["input"] == "1003 1004 1005 1006 1007 1008 1009".split()
    assert order["return"] == "0816 0817 0818 0819 0820 0821 0822".split()
    assert order["creative"] == "1010 1009 1008 1007".split()


def test_scope_matches_publishers_exactly_and_wildcard_matches_all(frame):
    ledger_df = frame(
        URL_LEDGER,
        [url_row(1), url_row(2, domain="cdn.pub0.example"), url_row(3, domain=None)],
    )
    allowlist = Scope(("pub0.example", "it's"))
    scopes = (
        allowlist,
        Scope(),
        replace(allowlist, first_day=TODAY),
        Scope(last_day=days_ago(1)),
        Scope(()),
    )
    assert [
        ledger_df.where(worklists.in_scope_sql(scope)).count() for scope in scopes
    ] == [1, 3, 0, 3, 0]
