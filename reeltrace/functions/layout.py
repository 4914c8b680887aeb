"""Storage layout: daily directories, download directories and result file names."""

from datetime import date

from reeltrace.functions.sql import literal
from reeltrace.functions.text import day_key

# Directory and file names that the customer's systems and existing media stores rely on.
FEED_ROOT = "DailyInput"
RESULT_ROOT = "DailyReturn"
CREATIVE_ROOT = "ReferenceCreative"
CREATIVE_REPORT_ROOT = "AdsIngestion"
LOCAL_COPY_ROOT = "reference"
DOWNLOAD_ROOT = "video"
RESPONSE_ROOT = "responses"
LIST_NAME = "filelist.txt"
RECORDS_PER_FOLDER = 10_000

_MAX_PATH_BYTES = 2_048


def day_path(root: str, day: date) -> str:
    """Return ``root/yyyy_MM/yyyyMMdd`` for a Python date."""
    return f"{root}/{day.year:04}_{day:%m}/{day.year:04}{day:%m%d}"


def day_folder(root: str, day: str) -> str:
    """Build the ``root/yyyy_MM/yyyyMMdd`` expression for a date column."""
    return f"concat({literal(root + '/')}, date_format({day}, 'yyyy_MM/yyyyMMdd'))"


def in_day_folder(root: str, day: str, name: str) -> str:
    return f"concat({day_folder(root, day)}, '/', {name})"


def local_copy_path(day: str, name: str) -> str:
    return f"concat({day_folder(LOCAL_COPY_ROOT, day)}, '/meta/', {name})"


def result_name(feed_name: str) -> str:
    """Insert ``_result`` before the first dot in the feed name, or append it if there is no dot."""
    stem = f"substring_index({feed_name}, '.', 1)"
    return f"concat({stem}, '_result', substr({feed_name}, length({stem}) + 1))"


def is_safe_path_segment(name: str) -> str:
    return f"({name} NOT IN ('', '.', '..') AND NOT contains({name}, '/'))"


def slug(text: str) -> str:
    """Build a unique, portable file name from the text's MD5 hash and its sanitized suffix."""
    return f"concat(md5({text}), '-', right(regexp_replace({text}, '[^A-Za-z0-9._-]', '_'), 100))"


def sanitize_name(name: str) -> str:
    """Return the name unchanged if it is a valid file name, otherwise its slug."""
    is_valid = f"{is_safe_path_segment(name)} AND octet_length({name}) <= 255 AND NOT contains({name}, chr(0))"
    return f"""IF({is_valid}, {name}, {slug(f"coalesce({name}, '')")})"""


def sanitize_path(path: str) -> str:
    """Apply :func:`sanitize_name` to each segment to prevent path traversal. An overlong path becomes one slug."""
    sanitized = f"array_join(transform(split({path}, '/'), step -> {sanitize_name('step')}), '/')"
    return (
        f"IF(octet_length({sanitized}) > {_MAX_PATH_BYTES}, {slug(path)}, {sanitized})"
    )


def asset_folder(feed_name: str = "csv_file") -> str:
    """Return a row's download directory. Requires ``url_date``, ``csv_file_number`` and ``id``."""
    position = "coalesce(csv_file_number, 0)"
    bucket = f"({position} - pmod({position}, {RECORDS_PER_FOLDER})) DIV {RECORDS_PER_FOLDER}"
    return f"concat('{DOWNLOAD_ROOT}/', {day_key('url_date')}, '/', {feed_name}, '/', {bucket}, '/', id)"


def task_folder() -> str:
    """Return a task's :func:`asset_folder` with the feed name sanitized."""
    return asset_folder(sanitize_name("csv_file"))


def response_path(url: str) -> str:
    """Return the storage path for prefetched URL content that is not yet tied to a row."""
    return f"concat('{RESPONSE_ROOT}/', left(md5({url}), 3), '/', md5({url}))"
