"""Predict download failures from the URL and file name, so that likely successes can be prioritized."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.statuses import IS_OWNER
from reeltrace.functions.urls import first_parameter, host, path_extension
from reeltrace.operators.downloads import is_reusable
from reeltrace.runtime import materialize
from reeltrace.settings import DownloadRule

_FEATURE_EXPRESSIONS = {
    "url_host": host("url"),
    "url_extension": path_extension("url"),
    "url_parameter": first_parameter("url"),
    "publisher": "domain",
    "name_is_reusable": f"string({is_reusable(DownloadRule())})",
}
_FEATURE_COLUMNS = [
    f"{expression} AS {name}" for name, expression in _FEATURE_EXPRESSIONS.items()
]


def get_download_attempts(ledger: DataFrame) -> DataFrame:
    """Return the rows that attempted a download, with a ``failed`` flag."""
    attempts = ledger.where(f"status = 'download_failed' OR {IS_OWNER}")
    return attempts.selectExpr(
        "id",
        "url_date",
        "url",
        "file_name",
        "domain",
        "status = 'download_failed' AS failed",
    )


def fit_failure_model(attempts: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features. Identical examples are aggregated into one weighted row."""
    weighted = (
        attempts.selectExpr(*_FEATURE_COLUMNS, "double(failed) AS label")
        .groupBy(*_FEATURE_EXPRESSIONS, "label")
        .count()
    )
    # Add one example per class with null features so the fit is defined when the history lacks one or both classes.
    prior = attempts.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 1L AS count"
    )
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURE_EXPRESSIONS),
            outputCol="features",
            numFeatures=2**16,
        ),
        LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=15, tol=1e-4, family="binomial"
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(weighted.unionByName(prior, allowMissingColumns=True))
    )


def score_failures(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``failure_score`` from 0 to 1 to rows with ``url``, ``file_name`` and ``domain``."""
    scored = model.transform(df.selectExpr("*", *_FEATURE_COLUMNS))
    return scored.select(
        *df.columns,
        F.round(vector_to_array("probability")[1], 4).alias("failure_score"),
    )


def area_under_roc(scored: DataFrame) -> float:
    labelled = scored.selectExpr("failure_score", "double(failed) AS label")
    return BinaryClassificationEvaluator(
        rawPredictionCol="failure_score", numBins=0
    ).evaluate(labelled)
