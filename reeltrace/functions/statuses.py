"""Ledger row predicates shared across jobs."""

IS_OWNER = "(brother_id = id)"
LACKS_FILE = "(status IN ('new', 'downloading', 'download_failed'))"
HAS_FILE = "(status IN ('download_success', 'query', 'query_success', 'query_failed'))"
AWAITS_DOWNLOAD = "(status = 'downloading')"
AWAITS_MATCH = "(status IN ('download_success', 'query'))"
IS_MATCHED = "(status = 'query_success' AND match_meta IS NOT NULL)"
IS_UNMATCHED = "(status = 'query_success' AND match_meta IS NULL)"
IS_OPEN = f"(NOT {IS_MATCHED})"

# Creative failure statuses, in the order they appear in notifications.
CREATIVE_FAILURES = ("md5_err", "no_exists", "dna_err")
