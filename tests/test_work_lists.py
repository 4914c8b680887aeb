"""Tests that jobs find all pending work without scanning finalized historical records."""

from dataclasses import replace
from functools import partial

import pytest

from reeltrace.operators import worklists
from reeltrace.plans import dispatch
from reeltrace.schemas import TASK_MESSAGES, URL_LEDGER
from reeltrace.settings import Scope
from reeltrace.sources import guides
from tests.model import md5
from tests.snapshots import (
    clip,
    days_ago,
    make_index_entry,
    media,
    message,
    response,
    url_row,
)

OPEN_STATUSES = (
    "new",
    "downloading",
    "download_failed",
    "download_success",
    "query",
    "query_failed",
    "query_success",
)
NEW_URLS = worklists.new_urls_worklist(Scope(publishers=("pub0.example",)))


def make_settled_rows(n_days):
    """Yield a matched URL, an out-of-scope URL and a permanently failed download for each historical day."""
    for day in range(n_days):
        base_id = 100 + 3 * day
        make_row = partial(url_row, url_date=days_ago(20 + day))
        yield make_row(
            base_id,
            status="query_success",
            brother_id=base_id,
            file_md5=f"old{day}",
            match_meta="spot",
        )
        yield make_row(base_id + 1, domain="elsewhere.example")
        yield make_row(base_id + 2, status="download_failed")


def make_open_rows():
    """Return one unlabeled row per open status, dated yesterday."""
    file_fields = {"file_md5": md5(clip(1, 9)), "video_path": "video/a"}
    return [
        url_row(n, status=status, **(file_fields if n > 3 else {}))
        for n, status in enumerate(OPEN_STATUSES, 1)
    ]


def test_worklist_is_complete_when_secondary_index_has_outdated_keys(
    start, monkeypatch
):
    run = start(url_ledger=[url_row(1)])
    with monkeypatch.context() as patch:
        patch.setattr(guides, "LEDGER_KEYS", (guides.RECORD_LOOKUP,))
        patch.setitem(
            guides.SECONDARY_INDEXES,
            URL_LEDGER.name,
            replace(guides.SECONDARY_INDEXES[URL_LEDGER.name], keys="record"),
        )
        run.state.keep_guides(URL_LEDGER)
    for is_indexed in (False, True):
        assert (
            run.state.is_guided(URL_LEDGER) == is_indexed
            and run.ledger.listed(NEW_URLS).count() == 1
        )
        run.state.keep_guides(URL_LEDGER)
