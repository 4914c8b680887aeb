"""Test that approximate and learned results stay within their stated error bounds of the exact results."""

import json
import os
import random
from datetime import date
from pathlib import Path

import pytest

from reeltrace.operators.learned_matching import LearnedRule, build_labelled_examples
from reeltrace.plans.training import train_failure_model, train_match_rule
from reeltrace.queries import media
from reeltrace.schemas import URL_LEDGER
from reeltrace.settings import MatchRule
from tests.model import fingerprint, md5
from tests.snapshots import clip, make_index_entry, url_row
from tests.snapshots import media as media_file


@pytest.fixture
def contents(model):
    return {
        md5(content): fingerprint(content)
        for content in model.media.values()
        if fingerprint(content)
    }


def is_within_error_tolerance(mismatches, population, max_error_rate):
    return len(mismatches) <= max(2, max_error_rate * len(population))


@pytest.mark.parametrize("percent", [8, 45])
def test_training_recovers_external_rule_without_holdout_leakage(
    start, tmp_path, percent
):
    overlaps = {
        clip(101 - overlap, 200 - overlap) + b" " * pad: overlap
        for overlap in range(1, 90)
        for pad in range(6)
    }
    files = [media_file(md5(content), content) for content in overlaps]

    def train(folder, holdout_label):
        ledger = [
            url_row(
                url_id,
                status="query_success",
                file_md5=md5(content),
                video_path=md5(content),
            )
            | {
                "match_meta": (
                    None
                    if overlap < percent
                    else holdout_label if md5(content) < "4" else "spot"
                )
            }
            for url_id, (content, overlap) in enumerate(overlaps.items())
        ]
        run = start(
            url_ledger=ledger,
            media_files=files,
            fingerprint_index=[make_index_entry("spot", clip(1, 100))],
        )
        return sorted(
            train_match_rule(run, str(tmp_path / folder))
            .drop("recorded_label")
            .collect()
        )

    assert train("honest", "spot") == train("scrambled", "wrong")
    rule = LearnedRule.from_json((tmp_path / "honest/rule.json").read_text()).rule
    quality = json.loads((tmp_path / "honest/quality.json").read_text())
    assert max(rule.sample_percent, rule.entry_percent) == percent
    assert quality["learned_rule"] == 1 and quality["fixed_rule"] < 0.9


def test_candidate_threshold_is_robust_to_one_mislabelled_example(start):
    overlap_labels = [
        (15, "spot"),
        (15, "spot"),
        (12, None),
        (12, None),
        (1, "spot"),
        (2, None),
    ]
    rows = [
        url_row(
            n,
            status="query_success",
            file_md5=str(n),
            video_path=str(n),
            match_meta=label,
        )
        for n, (_, label) in enumerate(overlap_labels)
    ]
    files = [
        media_file(str(n), clip(101 - overlap, 200 - overlap))
        for n, (overlap, _) in enumerate(overlap_labels)
    ]
    run = start(
        url_ledger=rows,
        media_files=files,
        fingerprint_index=[make_index_entry("spot", clip(1, 100))],
    )
    examples_df, loosest_rule = build_labelled_examples(
        run.state.read(URL_LEDGER), run.media, run.index.entries(), "true"
    )
    assert (
        loosest_rule == MatchRule(11, 11)
        and examples_df.where("size(candidates) > 0").count() == 4
    )
