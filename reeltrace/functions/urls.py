"""SQL expressions for parsing ad URLs."""

import re

# Media extensions that may precede a query string, in order of preference. The empty string matches any path.
MEDIA_EXTENSIONS = (".mp4", ".f4v", ".flv", ".m4a", ".ogg", ".mp3", ".wav", ".swf", "")


def fallback_url(url: str) -> str:
    """Return the URL without its query string, or null. This often still works after a signed URL expires.

    The ``contains`` check and the anchor don't affect the result; they limit regex backtracking on long URLs.
    """
    candidates = (
        rf"IF(contains({url}, '{extension}?'), "
        rf"nullif(regexp_extract({url}, r'(?dm)^(.*/.+?{re.escape(extension)})\?', 1), ''), NULL)"
        for extension in MEDIA_EXTENSIONS
    )
    return f"coalesce({', '.join(candidates)})"


def host(url: str) -> str:
    """Extract the lowercase host. The scheme is optional because feeds often omit it."""
    return (
        f"lower(regexp_extract({url}, '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)', 1))"
    )


def path_extension(url: str) -> str:
    return (
        rf"lower(regexp_extract(substring_index({url}, '?', 1), r'\.(\w{{1,5}})\z', 1))"
    )


def first_parameter(url: str) -> str:
    """Extract the first query parameter's name, which distinguishes signed URLs from cache busters."""
    return rf"regexp_extract({url}, r'\?(\w+)=', 1)"
