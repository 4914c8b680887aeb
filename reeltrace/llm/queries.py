"""The corpus operators, with their production settings, as functions of ``(spark, tables_dir)``.

``tables_dir`` contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. Archives and shards
are written to a new path in the shared scratch folder.
"""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.sql import literals
from reeltrace.llm.arrays import from_lists, to_binary
from reeltrace.llm.bpe import Tokenizer
from reeltrace.llm.collocations import mine_collocations
from reeltrace.llm.decontamination import find_leaks
from reeltrace.llm.jaccard_join import jaccard_join
from reeltrace.llm.language_id import LanguageModel
from reeltrace.llm.lm_scoring import CorpusModel
from reeltrace.llm.site_templates import extract_main_text
from reeltrace.llm.texts import prefer_small_batches
from reeltrace.llm.token_counts import length_histogram, with_percentiles
from reeltrace.llm.training_shards import read_sequences, write_shards
from reeltrace.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from reeltrace.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from reeltrace.runtime import new_scratch_path

# The crawl's URL policy: verdict, host and path prefix.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# The 25% of documents held out from training to evaluate language identification.
LANGUAGE_ID_HOLDOUT = "crc32(binary(string(doc_id))) % 4 <=> 2"
# The 20% of documents held out from training to evaluate the language model.
LANGUAGE_MODEL_HOLDOUT = "crc32(binary(string(doc_id))) % 5 <=> 1"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prefer_small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    return find_leaks(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the URL policy's allow or block verdict for each page, with the matching rule."""
    values_sql = ", ".join(f"({literals(rule)})" for rule in URL_RULES)
    rules = spark.sql(f"VALUES {values_sql} AS rules(verdict, host, path)")
    return apply_url_rules(read_table(spark, tables_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def warc_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicate the archives, and read back each page's record."""
    folder = new_scratch_path(spark, "warc")
    now = datetime.now(UTC)
    crawled = write_archives(
        read_table(spark, tables_dir, "pages"), f"{folder}/crawled", now
    )
    records = resolve_revisits(
        read_archives(deduplicate_archives(crawled, f"{folder}/deduplicated", now))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shuffled training shards, and read back one row per slot."""
    folder = new_scratch_path(spark, "shards")
    write_shards(read_table(spark, tables_dir, "documents"), folder, Tokenizer.load())
    return read_sequences(spark, folder).selectExpr(
        "* EXCEPT (token_ids)", "xxhash64(token_ids) AS ids_xxhash64"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""

    def compute_digests(round_trips: pa.Array) -> pa.Array:
        ids, offsets = from_lists(round_trips.field("ids"))
        binary_columns = to_binary(ids.astype("<u4"), 4 * offsets), round_trips.field(
            "decoded"
        )
        digests = (
            [hashlib.sha256(content).hexdigest() for content in column.to_pylist()]
            for column in binary_columns
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), *digests], ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    digest_udf = F.arrow_udf(
        compute_digests, "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    ).asNondeterministic()
    summary = digest_udf(Tokenizer.load().round_trip("text")).alias("trip")
    return (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", summary)
        .select("doc_id", "trip.*")
    )


def language_guesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents, and predict the language of every document."""
    docs = read_table(spark, tables_dir, "documents").selectExpr(
        "doc_id", "text", "lang", f"{LANGUAGE_ID_HOLDOUT} AS held_out"
    )
    prediction = LanguageModel.fit(docs.where("NOT held_out")).identify("text")
    return docs.select("doc_id", "held_out", prediction.alias("guess")).selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.margin AS score",
        "guess.rejected",
    )


def token_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count documents by token length, with totals, percentiles and each length's coverage as a context limit."""
    return with_percentiles(
        length_histogram(read_table(spark, tables_dir, "documents"), Tokenizer.load())
    )


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    extracted = extract_main_text(read_table(spark, tables_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 85%."""
    return jaccard_join(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each language's 2,000 top-scoring phrases of two to five words that occur at least 100 times."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents, and score every document with it and a count-only baseline."""
    docs = read_table(spark, tables_dir, "documents")
    model = CorpusModel.fit(docs.where(f"NOT ({LANGUAGE_MODEL_HOLDOUT})"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{LANGUAGE_MODEL_HOLDOUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )
