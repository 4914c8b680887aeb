"""Schemas and storage layouts of the tables that the jobs read and write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Maximum id span of a ledger partition, which bounds how much data a single-row update rewrites.
IDS_PER_RANGE = 2**17
ID_RANGE = f"id DIV {IDS_PER_RANGE}"

_MEGABYTE = 1024 * 1024
_LOG_BUCKET_STRIDE = 2**14


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout. Updatable tables have a primary ``key`` and a partition expression ``part``.

    ``day`` is a ledger's date column. Lookup tables are hashed on the ``bucketed_by`` columns into folders of about
    ``bucket_bytes``; for an integer column, ``stride`` consecutive values share a bucket. A filter on the leading
    ``sorted_by`` columns skips most pages of a bucket. A ``shared`` table allows concurrent appends, because no writer
    depends on its contents. A ``bulky`` table uses stronger compression.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    part: str | None = None
    day: str | None = None
    bucketed_by: tuple[str, ...] = ()
    bucket_bytes: int = 64 * _MEGABYTE
    stride: int = 1
    sorted_by: tuple[str, ...] = ()
    shared: bool = False
    bulky: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet files with this schema. Missing columns are null; missing or corrupt files raise an error."""
        return (
            spark.read.schema(self.ddl)
            .options(ignoreMissingFiles=False, ignoreCorruptFiles=False)
            .parquet(*paths)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in schema order and cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


def _define_log_table(name: str, ddl: str, by: str) -> Table:
    """Define a table bucketed by ranges of an increasing id, so that even a large batch reads few buckets."""
    return Table(
        name,
        ddl,
        bucketed_by=(by,),
        bucket_bytes=4 * _MEGABYTE,
        stride=_LOG_BUCKET_STRIDE,
    )


URL_LEDGER = Table(
    "url_ledger",
    """id BIGINT, ad_idc STRING, file_name STRING, url STRING, url_date DATE, domain STRING, file_md5 STRING,
    csv_file STRING, csv_file_number BIGINT, brother_id BIGINT, status STRING, error_code INT,
    is_valid_url BOOLEAN, is_valid_file BOOLEAN, is_ingested BOOLEAN, download_speed INT, download_count INT,
    file_size BIGINT, duration INT, video_path STRING, feature_dir STRING, query_count INT, match_meta STRING,
    created_at TIMESTAMP, updated_at TIMESTAMP, file_from_stream BOOLEAN, label_from_stream BOOLEAN""",
    key=("id",),
    part=f"concat(coalesce(string(url_date), 'none'), '_', {ID_RANGE})",
    day="url_date",
    bulky=True,
)
CREATIVE_LEDGER = Table(
    "creative_ledger",
    """id BIGINT, status STRING, video_date DATE, video_path STRING, number BIGINT, file_size BIGINT,
    match_meta STRING, filename STRING, created_at TIMESTAMP, updated_at TIMESTAMP""",
    key=("id",),
    part=f"concat(coalesce(string(video_date), 'none'), '_', {ID_RANGE})",
    day="video_date",
)
INPUT_DAYS = Table(
    "input_days",
    """id BIGINT, daily DATE, files STRING, status STRING, im_files STRING, dl_start BIGINT, dl_end BIGINT,
    im_start BIGINT, im_end BIGINT, local_dir STRING, created_at TIMESTAMP, updated_at TIMESTAMP""",
)
RETURN_DAYS = Table(
    "return_days",
    """id BIGINT, daily DATE, files STRING, status STRING, ul_files STRING, ex_start BIGINT, ex_end BIGINT,
    ul_start BIGINT, ul_end BIGINT, local_dir STRING, created_at TIMESTAMP, updated_at TIMESTAMP""",
)
STAGED_DAYS = Table("staged_days", RETURN_DAYS.ddl)
CREATIVE_DAYS = Table(
    "creative_days",
    """id BIGINT, video_date DATE, num BIGINT, status BOOLEAN, started_at TIMESTAMP, ended_at TIMESTAMP,
    created_at TIMESTAMP, updated_at TIMESTAMP""",
)
URL_KEYS = Table(
    "url_keys",
    "key BIGINT, kind INT, url_date DATE, id BIGINT, last_change TIMESTAMP",
    bucketed_by=("key",),
    bucket_bytes=4 * _MEGABYTE,
    sorted_by=("kind",),
    shared=True,
)
FINGERPRINT_INDEX = Table(
    "fingerprint_index",
    "label STRING, hashes ARRAY<STRING>, registered_at TIMESTAMP",
    bucketed_by=("label",),
    bulky=True,
)
POSTINGS = Table(
    "postings",
    "feature BIGINT, entry BIGINT, size INT",
    bucketed_by=("feature",),
    bucket_bytes=4 * _MEGABYTE,
    shared=True,
)
INDEX_ANSWERS = Table(
    "index_answers",
    """file_path STRING, modified_at TIMESTAMP, kind STRING, outcome STRING, label STRING, n_shared INT,
    answered_at TIMESTAMP""",
    bucketed_by=("file_path",),
)
MERGED_LABELS = Table(
    "merged_labels",
    "label STRING, kept_label STRING, n_shared INT, merged_at TIMESTAMP",
)
MEDIA_FILES = Table(
    "media_files", "file_path STRING, modified_at TIMESTAMP, content BINARY"
)
DIGESTS = Table(
    "digests",
    "file_path STRING, modified_at TIMESTAMP, file_size BIGINT, file_md5 STRING",
    bucketed_by=("file_path",),
)
FEATURES = Table(
    "features",
    "file_md5 STRING, outcome STRING, n_frames INT, hashes ARRAY<STRING>",
    bucketed_by=("file_md5",),
    bulky=True,
)

FEED_FILES = Table(
    "feed_files",
    "csv_file STRING, folder_day DATE, modified_at TIMESTAMP, content BINARY",
)
LIST_LINES = Table(
    "list_lines", "root_dir STRING, folder_day DATE, line_no BIGINT, line_text STRING"
)
FETCH_RESPONSES = Table(
    "fetch_responses", "url STRING, exit_code INT, elapsed_ms INT, content BINARY"
)
RESPONSES = Table(
    "responses",
    "url STRING, exit_code INT, elapsed_ms INT, file_size BIGINT, file_md5 STRING, file STRING",
)
TASK_MESSAGES = Table(
    "task_messages",
    "message_id BIGINT, queue_name STRING, sent_at TIMESTAMP, body STRING",
)
MATCHER_RESULTS = Table(
    "matcher_results",
    "run_id BIGINT, url_id BIGINT, step STRING, exit_code INT, output_text STRING, finished_at TIMESTAMP",
)

ALERTS = Table(
    "alerts",
    "alert_day DATE, kind STRING, audience STRING, raised_at TIMESTAMP",
    shared=True,
)
PROBLEMS = Table(
    "problems",
    "job STRING, day DATE, subject STRING, position BIGINT, problem STRING, raised_at TIMESTAMP",
    shared=True,
)
QUARANTINE = _define_log_table(
    "quarantine",
    "message_id BIGINT, source STRING, queue_name STRING, verdict STRING, missing_keys STRING, body STRING",
    by="message_id",
)
REJECTED_LEDGER_ROWS = Table("set_aside", "ledger STRING, problem STRING, raw STRING")
DOWNLOAD_TASKS = _define_log_table(
    "download_tasks",
    """message_id BIGINT, source STRING, queue_name STRING, id BIGINT, url STRING, domain STRING, csv_file STRING,
    csv_file_number BIGINT, file_name STRING, url_date DATE, download_count INT""",
    by="message_id",
)
MERGED_RUNS = _define_log_table(
    "merged_runs",
    "run_id BIGINT, url_id BIGINT, outcome STRING, label STRING",
    by="run_id",
)
UNKNOWN_RUNS = _define_log_table("unknown_runs", MERGED_RUNS.ddl, by="run_id")

DOWNLOAD_LOG = _define_log_table(
    "download_log",
    """message_id BIGINT, source STRING, queue_name STRING, id BIGINT, outcome STRING, brother_id BIGINT,
    file_md5 STRING""",
    by="message_id",
)
MATCH_LOG = _define_log_table(
    "match_log",
    "message_id BIGINT, source STRING, queue_name STRING, id BIGINT, outcome STRING, match_meta STRING",
    by="message_id",
)
STREAM_OWNERS = Table(
    "stream_owners",
    "id BIGINT, message_id BIGINT, file_name STRING, domain STRING, url_date DATE, file_md5 STRING, video_path STRING",
    bucketed_by=("file_name", "domain"),
    bucket_bytes=4 * _MEGABYTE,
)
STREAM_DONORS = Table(
    "stream_donors",
    "message_id BIGINT, id BIGINT, file_md5 STRING, match_meta STRING, feature_dir STRING",
    bucketed_by=("file_md5",),
    bucket_bytes=4 * _MEGABYTE,
)
SENT_TASKS = _define_log_table(
    "sent_tasks",
    "message_id BIGINT, source STRING, queue_name STRING, sent_at TIMESTAMP, url_id BIGINT",
    by="url_id",
)
URL_MATCH_STATE = Table(
    "url_match_state",
    """url_id BIGINT, n_attempts BIGINT, last_run_id BIGINT, last_outcome STRING, status STRING,
    match_meta STRING""",
    key=("url_id",),
    part=f"concat(pmod(shiftright(url_id, 20), 4096), '_', url_id DIV {IDS_PER_RANGE})",
)
QUEUE_VOLUME = Table(
    "queue_volume",
    """queue_name STRING, hour_start TIMESTAMP, n_deliveries BIGINT, n_messages BIGINT, n_redelivered BIGINT,
    body_bytes BIGINT""",
    key=("queue_name", "hour_start"),
    part="unix_seconds(hour_start) DIV 86400",
)
HANDOFFS = Table(
    "handoffs",
    """download_message_id BIGINT, match_message_id BIGINT, url_id BIGINT, queue_name STRING,
    latency_ms BIGINT""",
)

LEDGERS = (URL_LEDGER, CREATIVE_LEDGER, INPUT_DAYS, RETURN_DAYS, CREATIVE_DAYS)
# Tables imported when an existing deployment migrates to these jobs.
CORE_TABLES = (*LEDGERS, FINGERPRINT_INDEX, MEDIA_FILES)
# Tables that jobs append to, and that therefore accumulate small files.
GROWING_TABLES = (
    URL_LEDGER,
    CREATIVE_LEDGER,
    FINGERPRINT_INDEX,
    INDEX_ANSWERS,
    DIGESTS,
    FEATURES,
    ALERTS,
    PROBLEMS,
    QUARANTINE,
    DOWNLOAD_TASKS,
    MERGED_RUNS,
    UNKNOWN_RUNS,
    DOWNLOAD_LOG,
    MATCH_LOG,
    STREAM_OWNERS,
    STREAM_DONORS,
    SENT_TASKS,
    HANDOFFS,
)
