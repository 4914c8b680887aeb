"""Train the match rule and the failure model on ledger history, save them and evaluate them on a holdout set."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from reeltrace.functions.sql import literal
from reeltrace.operators.failure_model import (
    area_under_roc,
    fit_failure_model,
    get_download_attempts,
    score_failures,
)
from reeltrace.operators.learned_matching import (
    compute_rule_accuracy,
    fit_rule,
    build_labelled_examples,
)
from reeltrace.plans.run import Run
from reeltrace.runtime import materialize, qualify_path
from reeltrace.schemas import FINGERPRINT_INDEX, URL_LEDGER
from reeltrace.sources import files

_log = logging.getLogger(__name__)

# MD5 hashes are uniformly distributed, so splitting on the first hex digit gives a deterministic 25% holdout.
_HOLDOUT_FILTER = "left(file_md5, 1) IN ('0', '1', '2', '3')"


def train_match_rule(run: Run, folder: str) -> DataFrame:
    """Fit the match rule, write ``rule.json`` and ``quality.json`` to ``folder`` and return the holdout predictions."""
    folder = qualify_path(run.spark, folder)
    ledger = run.state.read(URL_LEDGER)
    index = run.state.read(FINGERPRINT_INDEX)
    train_filter = f"NOT {_HOLDOUT_FILTER}"
    examples, loosest_rule = build_labelled_examples(
        ledger, run.media, index, train_filter, run.settings.match, run.fingerprints
    )
    model = fit_rule(examples.where(train_filter), loosest_rule)
    holdout = examples.where(_HOLDOUT_FILTER)
    files.write_bytes(f"{folder}/rule.json", model.to_json().encode())
    _write_quality_report(
        folder,
        compute_rule_accuracy(
            holdout, learned_rule=model.rule, fixed_rule=run.settings.match
        ),
    )
    return model.predict(holdout).drop("candidates")


def train_failure_model(run: Run, folder: str, first_held_out_day: date) -> DataFrame:
    """Fit a Spark ML ``model``, write it and ``quality.json`` to a new ``folder`` and return the holdout scores."""
    folder = qualify_path(run.spark, folder)
    attempts = get_download_attempts(run.state.read(URL_LEDGER))
    holdout_filter = f"url_date >= {literal(first_held_out_day)}"
    fit_failure_model(attempts.where(f"NOT {holdout_filter}")).save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    scored = materialize(
        score_failures(model, attempts.where(holdout_filter)).selectExpr(
            "id", "failed", "failure_score"
        )
    )
    _write_quality_report(folder, {"area_under_roc": area_under_roc(scored)})
    return scored


def _write_quality_report(folder: str, metrics: dict[str, float | None]) -> None:
    _log.info("held-out quality of %s: %s", folder, metrics)
    files.write_bytes(f"{folder}/quality.json", json.dumps(metrics).encode())
