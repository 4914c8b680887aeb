"""Test language identification accuracy and rejection on held-out documents."""

import re
import zlib

import pytest
import zstandard

from reeltrace.llm.language_id import LanguageModel
from reeltrace.llm.queries import language_guesses
from tests.llm.corpus import DOCUMENTS_SCHEMA

ENGLISH = "the weather was fine and the children were playing in the garden with their friends"
GERMAN = "das wetter war schön und die kinder spielten mit ihren freunden im garten hinter dem haus"
TRAINING_ROWS = [
    *[(1, ENGLISH, "en")] * 2,
    (None, GERMAN, "de"),
    (2, "no label"),
    (3, None, "fr"),
    (4, "1", "es"),
]


def test_predictions_match_compressing_each_chunk_independently(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    model = LanguageModel.fit(docs, dictionary_bytes=20_000)
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
        "window_log": 16,
    }
    search_options = {
        "strategy": zstandard.STRATEGY_GREEDY,
        "min_match": 4,
        "search_log": 4,
        "hash_log": 17,
        "chain_log": 17,
    }
    parameters = zstandard.ZstdCompressionParameters(**frame_options, **search_options)

    def get_compressed_size(chunk, content):
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            ).compress(chunk)
        )

    for text, prediction in (
        docs.where("doc_id < 40").select("text", model.identify("text")).collect()
    ):
        normalized = b" %b " % b" ".join(
            re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
        )
        chunks = [
            normalized[i : i + 1024] + bytes(32)
            for i in range(0, len(normalized), 1024)
        ]
        sizes = {
            lang: sum(get_compressed_size(chunk, content) for chunk in chunks)
            for lang, content in model.dictionaries.items()
        }
        best, second_best, *_ = sorted(sizes, key=sizes.get)
        assert (prediction.lang, prediction.margin) == (
            best,
            pytest.approx(1 - sizes[best] / sizes[second_best]),
        )


def test_identifies_language_of_held_out_documents(spark, corpus):
    result = language_guesses(spark, corpus)
    assert result.columns == ["doc_id", "held_out", "lang_pred", "score", "rejected"]
    rows = result.join(
        spark.read.parquet(f"{corpus}/documents.parquet"), "doc_id", "full"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.01 * len(held_out)


def test_held_out_labels_are_excluded_from_training(spark, table, tmp_path):
    held_out_id, train_id = (
        next(n for n in range(99) if (zlib.crc32(b"%d" % n) % 4 == 2) == is_held_out)
        for is_held_out in (1, 0)
    )
    table(
        DOCUMENTS_SCHEMA,
        [(held_out_id, GERMAN, "de"), (train_id, ENGLISH, "en")],
        tmp_path / "documents.parquet",
    )
    assert {
        row.lang_pred for row in language_guesses(spark, str(tmp_path)).collect()
    } == {"en"}


def test_fit_enforces_sample_and_language_limits(table):
    docs = table(
        DOCUMENTS_SCHEMA, [(n, f"text number {n}", f"l{n % 3}") for n in range(300)]
    )
    assert [
        text.count(b"text")
        for text in LanguageModel.fit(docs, sample_rows=4).dictionaries.values()
    ] == [4] * 3
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(docs, max_languages=2)
