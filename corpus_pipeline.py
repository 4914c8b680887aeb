"""Convert raw documents to training token ids: language filtering, deduplication, decontamination, then encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Filter stages return the
retained rows unchanged, including any extra columns. All stages accept an empty table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm.bpe import Tokenizer
from reeltrace.llm.decontamination import drop_contaminated
from reeltrace.llm.jaccard_join import drop_near_duplicates
from reeltrace.llm.language_id import LanguageModel
from reeltrace.llm.queries import read_table
from reeltrace.llm.staging import stored, workspace
from reeltrace.llm.texts import prefer_small_batches, sanitize_text

_log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose language is ambiguous (including ties) or that contain no letters.

    If no ``model`` is given, one is fitted on the rows with a ``lang`` label and applied to all rows. If no row is
    labeled, a warning is logged and every text containing a letter is kept. Long texts are not truncated, and
    duplicate rows get the same result.
    """
    prefer_small_batches(spark)
    model = model or LanguageModel.fit(docs)
    if not model.dictionaries:
        _log.warning(
            "no document has a language to learn from, so none is dropped for its language"
        )
        return docs.where(sanitize_text("text").rlike(r"\p{L}"))
    return docs.where(~model.identify("text")["rejected"])


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using 5-word shingles and an 80% Jaccard threshold.

    Null ids sort last, and duplicate rows are reduced to one. Long texts are not truncated, and texts without words
    match nothing.
    """
    prefer_small_batches(spark)
    return drop_near_duplicates(docs, width=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. The threshold is inclusive.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and whether the ids decode back to the text.

    Null text is treated as empty, long texts are not truncated, and duplicate rows are each encoded.
    """
    prefer_small_batches(spark)
    round_trip = Tokenizer.load().round_trip("text")
    digest = F.md5(sanitize_text("text"))
    return docs.select(
        "doc_id", round_trip.alias("trip"), digest.alias("digest")
    ).selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) n_tokens",
        "trip.ids AS token_ids",
        "md5(trip.decoded) = digest AS round_trip",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, apply_filter in filter_stages:
            docs = materialize(apply_filter(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
