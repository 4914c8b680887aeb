"""String expressions. Only space, tab, CR and LF count as whitespace."""


def words(text: str) -> str:
    """Split text into whitespace-delimited words."""
    return rf"regexp_extract_all({text}, r'[^ \t\r\n]+', 0)"


def strip_whitespace(text: str) -> str:
    return rf"btrim({text}, ' \t\r\n')"


def split_names(name_list: str) -> str:
    """Split a comma-separated list into distinct names. Blank items are dropped; the rest are not trimmed."""
    return f"array_distinct(filter(split(coalesce({name_list}, ''), ','), item -> {strip_whitespace('item')} != ''))"


def content_id(digest: str) -> str:
    """Format a digest as a UUID-style (8-4-4-4-12) id, used as the file's label in the index."""
    substr_args = ("1, 8", "9, 4", "13, 4", "17, 4", "21")
    return (
        "concat("
        + ", '-', ".join(f"substr({digest}, {args})" for args in substr_args)
        + ")"
    )


def day_key(day: str) -> str:
    return f"date_format({day}, 'yyyyMMdd')"


def parse_day_key(text: str) -> str:
    """Parse exactly eight digits as a ``yyyyMMdd`` date, returning null for invalid input."""
    return rf"try_to_date(regexp_extract({text}, r'\A(?!0000)[0-9]{{8}}\z', 0), 'yyyyMMdd')"


def csv_field(value: str) -> str:
    """Format a value as an RFC 4180 field, quoting only when needed. Null becomes an empty field."""
    text = f"coalesce(CAST({value} AS STRING), '')"
    needs_quoting = " OR ".join(
        f"contains({text}, '{char}')" for char in (",", '"', r"\r", r"\n")
    )
    return (
        f"""IF({needs_quoting}, concat('"', replace({text}, '"', '""'), '"'), {text})"""
    )
