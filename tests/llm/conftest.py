import base64
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltrace.llm.bpe import DEFAULT_RANKS, Tokenizer
from reeltrace.llm.bpe_merges import SPLIT_PATTERN


@pytest.fixture
def table(spark, tmp_path_factory):
    """Create a multi-file Parquet table from tuples. Omitted trailing columns are null."""

    def create_table(ddl, rows, folder=None, n_files=3):
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        folder = folder or tmp_path_factory.mktemp("table")
        folder.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row)) for row in rows]
        for part in range(n_files):
            pq.write_table(
                pa.Table.from_pylist(records[part::n_files], schema),
                folder / f"{part}.parquet",
            )
        return spark.read.schema(ddl).parquet(str(folder))

    return create_table


@pytest.fixture(scope="session")
def corpus():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that converts text to token IDs with tiktoken."""
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
