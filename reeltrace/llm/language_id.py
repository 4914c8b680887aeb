"""Compression-based language identification: predict the language whose dictionary compresses the text best."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm.texts import MEGABYTE, map_texts, sanitize_text
from reeltrace.runtime import exprs

UNDETERMINED = "und"
# Texts are compressed in passages of this size. Without chunking, a long text would act as its own
# dictionary, and its margin would shrink as its length grows.
PASSAGE_SIZE = 1024

_LETTER = r"\p{L}"
# ASCII digits and punctuation are language-neutral, so they are treated as word separators.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(0x100)
)
# Zstandard stores barely compressible input raw, so a short text would have the same size with every dictionary.
# This padding makes every passage compressible, so each dictionary match is reflected in the output size.
_PADDING = bytes(32)


@dataclass(frozen=True)
class LanguageModel:
    """One Zstandard raw-content dictionary per language, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_rows: int = 256,
        dictionary_bytes: int = 128 * 1024,
        max_languages: int = 256,
    ) -> LanguageModel:
        """Fit the model on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang`` or no letters.

        Samples one passage from each of at most ``sample_rows`` texts per language. Sampling is by text hash, so
        duplicates are sampled once and the result is independent of row order and partitioning. Each dictionary is
        truncated to ``dictionary_bytes``, which by default may cover only half of the passages. To bound the model
        size, raises ``ValueError`` if there are more than ``max_languages`` labels.
        """
        texts_df = labelled_df.where("lang IS NOT NULL").select(
            "lang", sanitize_text("text").alias("text")
        )
        start_expr = f"int(pmod(xxhash64(draw), greatest(length(text) - {PASSAGE_SIZE}, 0) + 1)) + 1"
        sample_df = (
            texts_df.where(F.col("text").rlike(_LETTER))
            .selectExpr("lang", "text", "xxhash64(text) AS draw")
            .selectExpr(
                "lang", "draw", f"substr(text, {start_expr}, {PASSAGE_SIZE}) AS passage"
            )
            .groupBy("lang", F.pmod("draw", F.lit(sample_rows)))
            .agg(*exprs("min(struct(draw, passage)) AS drawn", "count(*) AS n_texts"))
            .groupBy("lang")
            .agg(
                *exprs(
                    "sort_array(collect_list(drawn)).passage AS passages",
                    "sum(n_texts) AS n_texts",
                )
            )
        )
        languages = sample_df.orderBy(F.desc("n_texts"), "lang").take(max_languages + 1)
        if len(languages) > max_languages:
            raise ValueError(f"the rows have more than {max_languages} languages")
        return cls(
            {
                row.lang: _normalise_text(" ".join(row.passages))[:dictionary_bytes]
                for row in languages
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        rows = spark.read.parquet(path).orderBy("rank").collect()
        return cls({row.lang: bytes(row.dictionary) for row in rows})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table so it can be reused on unlabelled corpora."""
        rows = [(rank, *entry) for rank, entry in enumerate(self.dictionaries.items())]
        spark.createDataFrame(
            rows, "rank INT, lang STRING, dictionary BINARY"
        ).coalesce(1).write.parquet(path)

    def identify(self, text: Column | str, min_margin: float = 0.01) -> Column:
        """Return a struct of ``lang``, ``margin`` and ``rejected`` for each full text. No other column is read.

        ``margin`` (0 to 1) is the fraction of bytes the best dictionary saves over the runner-up, or over using no
        dictionary in a single-language model. Below ``min_margin`` the text is ``rejected``, but ``lang`` still holds
        the top prediction; ties go to the more common language. Null texts, texts without letters, and all texts
        under an empty model (e.g. fitted on an empty table) are rejected as ``und`` with margin 0. Passages of a long
        text are weighted equally, and duplicates get identical results. Case, ASCII digits and punctuation are ignored.
        """
        languages = list(self.dictionaries)
        dictionaries = list(self.dictionaries.values())
        if len(dictionaries) == 1:
            dictionaries.append(b"")

        def identify_language(texts: pa.Array) -> pa.Array:
            compressors = list(map(_build_compressor, dictionaries))
            has_letter = regex.compile(_LETTER).search
            predictions = []
            for value in texts.to_pylist():
                if not languages or not has_letter(value):
                    predictions.append(
                        {"lang": UNDETERMINED, "margin": 0.0, "rejected": True}
                    )
                    continue
                sizes = _compressed_sizes(_normalise_text(value), compressors)
                best_idx, second_idx = np.argsort(sizes, kind="stable")[:2]
                margin = (
                    1 - sizes[best_idx] / sizes[second_idx]
                    if best_idx < len(languages)
                    else 0.0
                )
                lang = languages[min(best_idx, len(languages) - 1)]
                predictions.append(
                    {"lang": lang, "margin": margin, "rejected": margin < min_margin}
                )
            return pa.array(predictions)

        return_type = "STRUCT<lang: STRING, margin: DOUBLE, rejected: BOOLEAN>"
        return map_texts(text, identify_language, return_type, 8 * MEGABYTE)


def _normalise_text(text: str) -> bytes:
    return b" %b " % b" ".join(text.lower().encode().translate(_WORD_BYTES).split())


def _compressed_sizes(
    data: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    passages = [
        data[start : start + PASSAGE_SIZE] + _PADDING
        for start in range(0, len(data), PASSAGE_SIZE)
    ]
    return [
        sum(map(len, map(compressor.compress, passages))) for compressor in compressors
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor tuned for short, syllable-length matches and minimal frame overhead."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        search_log=4,
        window_log=max(len(content), PASSAGE_SIZE).bit_length() + 1,
        hash_log=17,
        chain_log=17,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
