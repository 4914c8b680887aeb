"""Serialization and strict parsing of the JSON tasks on the download, retry and match queues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reeltrace.functions.sql import evaluate_once, is_in
from reeltrace.functions.text import day_key, parse_day_key

DOWNLOAD_QUEUE = "download"
RETRY_QUEUE = "download_retry"
MATCH_QUEUE = "match"
DOWNLOAD_QUEUES = (DOWNLOAD_QUEUE, RETRY_QUEUE)

# The keys that a download task must have, even if their values are null.
REQUIRED_KEYS = (
    "csv_file",
    "csv_file_number",
    "date",
    "domain",
    "filename",
    "id",
    "url",
)


def download_body_sql(download_count: str) -> str:
    """Return SQL that serializes a ledger row as a download task."""
    return _to_json_sql(
        f"""id, url, domain, csv_file, csv_file_number, file_name AS filename,
            {day_key("url_date")} AS date, {download_count} AS download_count"""
    )


def match_body_sql(retry: bool = False) -> str:
    """Return SQL that serializes a ledger row as a match task.

    Retries also include ``feature_dir``, which may contain previously extracted features.
    """
    fields = f"id, file_md5, csv_file, csv_file_number, video_path, {day_key('url_date')} AS url_date"
    return _to_json_sql(f"{fields}, feature_dir" if retry else fields)


def build_in_progress_tasks(ledger: DataFrame) -> DataFrame:
    """Build the expected queue name and task body for each claimed or downloaded row."""
    is_downloading = "status = 'downloading'"
    return ledger.where(
        "status IN ('downloading', 'download_success', 'query')"
    ).selectExpr(
        "id",
        "url_date",
        f"""CASE WHEN NOT {is_downloading} THEN '{MATCH_QUEUE}'
                 WHEN download_count > 0 THEN '{RETRY_QUEUE}'
                 ELSE '{DOWNLOAD_QUEUE}' END AS queue_name""",
        f"""CASE WHEN {is_downloading} THEN {download_body_sql("greatest(download_count, 0)")}
                 WHEN status = 'query' THEN {match_body_sql(retry=True)}
                 ELSE {match_body_sql()} END AS body""",
    )


def parse_download_tasks(messages: DataFrame) -> DataFrame:
    """Parse download and retry messages, adding a ``verdict`` and the task fields under their ledger column names.

    The verdict is ``not_object``, ``missing_key``, ``bad_value`` or ``valid``. Fields with the wrong JSON
    type are parsed as null.
    """
    download_messages = messages.where(is_in("queue_name", DOWNLOAD_QUEUES))
    missing_keys_sql = ", ".join(
        f"IF(task.{key} IS NULL, '{key}', NULL)" for key in REQUIRED_KEYS
    )
    typed_df = _parse_task_body(
        download_messages, (*REQUIRED_KEYS, "download_count")
    ).selectExpr(
        "* EXCEPT (task)",
        "task IS NOT NULL AS is_object",
        f"IF(task IS NULL, NULL, nullif(concat_ws(',', {missing_keys_sql}), '')) AS missing_keys",
        *(f"{_integer_field_sql(key)} AS {key}" for key in ("id", "csv_file_number")),
        *(
            f"{_string_field_sql(key)} AS {key}"
            for key in ("url", "domain", "csv_file")
        ),
        f"{_string_field_sql('filename')} AS file_name",
        f"{parse_day_key(_string_field_sql('date'))} AS url_date",
        f"coalesce(try_cast({_integer_field_sql('download_count')} AS INT), 0) AS download_count",
    )
    return typed_df.selectExpr(
        "* EXCEPT (is_object)",
        """CASE WHEN NOT is_object THEN 'not_object'
                WHEN missing_keys IS NOT NULL THEN 'missing_key'
                WHEN id IS NULL OR url_date IS NULL THEN 'bad_value'
                ELSE 'valid' END AS verdict""",
    )


def parse_match_tasks(messages: DataFrame) -> DataFrame:
    """Parse match queue messages like :func:`parse_download_tasks`. A task requires an id, a digest and a path."""
    integer_keys = ("id", "csv_file_number")
    string_keys = ("file_md5", "video_path", "csv_file", "feature_dir")
    match_messages = messages.where(f"queue_name = '{MATCH_QUEUE}'")
    typed_df = _parse_task_body(
        match_messages, (*integer_keys, *string_keys, "url_date")
    ).selectExpr(
        "* EXCEPT (task)",
        "task IS NOT NULL AS is_object",
        "string(NULL) AS missing_keys",
        *(f"{_integer_field_sql(key)} AS {key}" for key in integer_keys),
        *(f"{_string_field_sql(key)} AS {key}" for key in string_keys),
        f"{parse_day_key(_string_field_sql('url_date'))} AS url_date",
    )
    return typed_df.selectExpr(
        "* EXCEPT (is_object)",
        """CASE WHEN NOT is_object THEN 'not_object'
                WHEN id IS NULL OR file_md5 IS NULL OR video_path IS NULL THEN 'bad_value'
                ELSE 'valid' END AS verdict""",
    )


def with_url_id(messages: DataFrame) -> DataFrame:
    """Replace each message's body with its integer id as ``url_id``. Messages without one are dropped."""
    parsed_df = _parse_task_body(messages, ["id"]).selectExpr(
        "* EXCEPT (body, task)", f"{_integer_field_sql('id')} AS url_id"
    )
    return parsed_df.where("url_id IS NOT NULL")


def _to_json_sql(fields: str) -> str:
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"


def _parse_task_body(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse the body into a ``task`` struct, or null if it is not a JSON object.

    Fields are VARIANTs to preserve their JSON types. Spark stops parsing after the first JSON value, so to
    detect trailing text, the body is wrapped in an array that must end with a sentinel holding the body's MD5.
    """
    schema = (
        f"ARRAY<STRUCT<{', '.join(f'{key}: VARIANT' for key in keys)}, _seal: STRING>>"
    )
    wrapped_body = """concat('[', body, ',{"_seal":"', md5(body), '"}]')"""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parse_sql = f"from_json({wrapped_body}, '{schema}', {strict_options})"
    is_well_formed = "array_size(parsed) = 2 AND get(parsed, 1)._seal = md5(body)"
    return messages.selectExpr("*", f"{evaluate_once(parse_sql)} AS parsed").selectExpr(
        "* EXCEPT (parsed)",
        f"{evaluate_once(f'IF({is_well_formed}, get(parsed, 0), NULL)')} AS task",
    )


def _integer_field_sql(key: str) -> str:
    return f"IF(schema_of_variant(task.{key}) = 'BIGINT', try_cast(task.{key} AS BIGINT), NULL)"


def _string_field_sql(key: str) -> str:
    return f"IF(schema_of_variant(task.{key}) = 'STRING', CAST(task.{key} AS STRING), NULL)"
