"""In-memory, row-by-row reference implementation of the order-dependent jobs."""

import csv
import gzip
import hashlib
import io
import json
import re
import zlib
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cache
from operator import itemgetter

import pyarrow.parquet as pq

NOW = datetime(2024, 4, 30, 12, tzinfo=UTC)
PUBLISHERS = {f"pub{number}.example" for number in range(5)}
FIELDS = ("ad_idc", "url", "filename", "publisher_name")
DATE_ID_SORT_KEY = itemgetter("url_date", "id")


def md5(content):
    return hashlib.md5(content).hexdigest()


def content_id(digest):
    return re.sub("(.{8})(.{4})(.{4})(.{4})", r"\1-\2-\3-\4-", digest)


def fields_of(text):
    return re.findall(r"[^ \t\r\n]+", text)


def parse_file_names(names_csv):
    return {name for name in (names_csv or "").split(",") if fields_of(name)}


def parse_day(text):
    try:
        return date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text) else None
    except (TypeError, ValueError):
        return None


def recent_days(min_age, max_age):
    return [NOW.date() - timedelta(age) for age in range(max_age, min_age - 1, -1)]


@cache
def fingerprint(content):
    try:
        frames = fields_of((content or b"").decode())
    except UnicodeDecodeError:
        return frozenset()
    return frozenset(
        md5(" ".join(frames[i : i + 5]).encode()) for i in range(len(frames) - 4)
    )


def read_feed(name, content):
    """Return the feed file's records, or None if it is unreadable."""
    try:
        text = (gzip.decompress(content) if name.endswith(".gz") else content).decode()
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None
    reader = csv.DictReader(io.StringIO(text, newline=""), restval="")
    if not set(FIELDS) <= set(reader.fieldnames or ()):
        return None
    return [{field: record[field] for field in FIELDS} for record in reader]


class ReferenceIndex:
    def __init__(self, entries=(), sample_percent=22, entry_percent=22):
        self.percents = (sample_percent, entry_percent)
        self.entries = []
        self.holders = defaultdict(list)
        for label, features in entries:
            self.add(label, features)

    def add(self, label, features):
        for feature in features:
            self.holders[feature].append(len(self.entries))
        self.entries.append((label, len(features)))

    def stored(self):
        """Return the index as a downstream job reads it, with entries merged by label."""
        features_by_label = {label: set() for label, _ in self.entries}
        for feature, entry_ids in self.holders.items():
            for entry_id in entry_ids:
                features_by_label[self.entries[entry_id][0]].add(feature)
        return ReferenceIndex(features_by_label.items(), *self.percents)

    def overlaps(self, features):
        """Return ``(label, overlap count, entry size)`` for each entry sharing at least one feature."""
        counts = Counter(
            entry_id for feature in features for entry_id in self.holders[feature]
        )
        return [
            (self.entries[entry_id][0], overlap, self.entries[entry_id][1])
            for entry_id, overlap in counts.items()
        ]

    def best(self, features):
        """Return ``(label, overlap count)`` for the best match, or ``(None, None)`` if nothing matches."""
        matches = [
            (-overlap, label)
            for label, overlap, size in self.overlaps(features)
            if 100 * overlap
            >= max(self.percents[0] * len(features), self.percents[1] * size)
        ]
        return (min(matches)[1], -min(matches)[0]) if matches else (None, None)

    def match_or_register(self, new_label, features):
        label, overlap = self.best(features)
        if label is None:
            self.add(new_label, features)
        return (new_label, None) if label is None else (label, overlap)


class ReferenceModel:
    """Pipeline state loaded from a snapshot. Each job mutates the state and returns its rows as dicts."""

    def __init__(self, snapshot):
        self.snapshot = snapshot
        self.ledger = self.table("url_ledger")
        self.media = {
            row["file_path"]: row["content"] for row in self.table("media_files")
        }
        self.responses = {row["url"]: row for row in self.table("fetch_responses")}
        self.feeds = {
            (row["folder_day"], row["csv_file"]): row["content"]
            for row in self.table("feed_files")
        }
        self.index = ReferenceIndex(
            (row["label"], set(row["hashes"] or ()) - {None})
            for row in self.table("fingerprint_index")
        )
        self.lists = defaultdict(list)
        for row in sorted(self.table("list_lines"), key=itemgetter("line_no")):
            if fields_of(row["line_text"]):
                self.lists[row["root_dir"], row["folder_day"]].append(
                    row["line_text"].strip(" \t\r\n")
                )
        self.alerts, self.day_writes = set(), {}

    def table(self, name):
        return pq.read_table(f"{self.snapshot}/{name}.parquet").to_pylist()

    def listed_days(self, root_dir):
        return sorted(day for root, day in self.lists if root == root_dir)

    def feed_records(self):
        return [
            record
            | {"folder_day": day, "csv_file": name, "csv_file_number": row_number}
            for (day, name), content in sorted(self.feeds.items())
            for row_number, record in enumerate(read_feed(name, content) or (), 1)
        ]

    def day_verdict(self, day):
        for fields in map(fields_of, self.lists.get(("DailyInput", day), ())):
            if len(fields) != 2:
                return "bad_line"
            if (day, fields[0]) not in self.feeds:
                return "missing_file"
            if md5(self.feeds[day, fields[0]]) != fields[1]:
                return "md5_mismatch"
        return "ok" if ("DailyInput", day) in self.lists else "no_manifest"

    def load_file(self, day, name):
        records = (
            read_feed(name, self.feeds[day, name])
            if (day, name) in self.feeds
            else None
        )
        if records is None:
            return "unreadable"
        keys = {record["ad_idc"] for record in records}
        conflicting_rows = [row for row in self.ledger if row["ad_idc"] in keys]
        if "" in keys or len(keys) < len(records):
            return "empty_key" if "" in keys else "repeated_key"
        if conflicting_rows:
            return (
                "taken_key"
                if all("imported" in row for row in conflicting_rows)
                else "known_key"
            )
        max_id = max((row["id"] for row in self.ledger), default=0)
        for row_number, record in enumerate(records, 1):
            self.ledger.append(
                record
                | {
                    "id": max_id + row_number,
                    "url_date": day,
                    "csv_file": name,
                    "csv_file_number": row_number,
                }
                | {
                    "file_name": record["filename"] or None,
                    "domain": record["publisher_name"] or None,
                }
                | {"status": "new", "is_valid_url": True, "imported": True}
                | dict.fromkeys(
                    ["brother_id", "download_count", "query_count", "file_size"], 0
                )
                | dict.fromkeys(["file_md5", "video_path", "match_meta"])
            )
        return "loaded"

    def import_day(self, day, names, loaded=()):
        loaded = {
            *loaded,
            *(
                name
                for name in sorted(names - set(loaded))
                if self.load_file(day, name) == "loaded"
            ),
        }
        self.day_writes["input", day] = (
            "import_ok" if names <= loaded else "import_err",
            len(loaded),
        )
        if not names <= loaded:
            self.alerts.add((day, "import_error"))

    def import_new_days(self, days):
        for day in sorted(
            set(days) - {row["daily"] for row in self.table("input_days")}
        ):
            manifest_status = self.day_verdict(day)
            if manifest_status == "ok":
                self.import_day(
                    day, {fields_of(line)[0] for line in self.lists["DailyInput", day]}
                )
            elif manifest_status in ("missing_file", "bad_line") or day in recent_days(
                1, 1
            ):
                self.alerts.add((day, manifest_status))
        return [row for row in self.ledger if "imported" in row]

    def daily_input(self):
        for row in sorted(self.table("input_days"), key=itemgetter("daily")):
            if row["daily"] >= recent_days(1, 7)[0] and row["status"] != "import_ok":
                self.import_day(
                    row["daily"],
                    parse_file_names(row["files"]),
                    parse_file_names(row["im_files"]),
                )
        return self.import_new_days(recent_days(1, 7))

    def fetch(self, url, attempts):
        """Simulate a fetch and return ``(succeeded, bytes received)``."""
        response = self.responses.get(url, {})
        succeeded = response.get("exit_code") == 0 and bool(response["content"])
        if not succeeded and url and (attempts or 0) >= 5:
            for extension in ".mp4 .f4v .flv .m4a .ogg .mp3 .wav .swf ".split(" "):
                if url_match := re.search(rf"(.*/.+?{re.escape(extension)})\?", url):
                    return self.fetch(url_match[1], 0)
        return succeeded, response.get("content") or b""

    def download(self, tasks, owners):
        """Return ``(outcome, owner, bytes received)`` for each download task."""
        owners_by_key, outcomes = defaultdict(list), []
        for owner in owners:
            owners_by_key[owner["file_name"], owner["domain"]].append(dict(owner))
        for task in tasks:
            candidates = owners_by_key[task["file_name"], task["domain"]]
            reusable = [
                owner
                for owner in candidates
                if (task["url_date"] - owner["url_date"]).days <= 60
            ]
            if (
                reusable
                and task["domain"]
                and len((task["file_name"] or "").encode()) > 10
            ):
                outcomes.append(("reused", min(reusable, key=itemgetter("id")), None))
                continue
            succeeded, content = self.fetch(task["url"], task["download_count"])
            if succeeded:
                candidates.append(
                    task
                    | {
                        "file_md5": md5(content),
                        "video_path": f"fetched/{md5(content)}",
                    }
                )
                self.media[candidates[-1]["video_path"]] = content
            outcomes.append(
                ("fetched", candidates[-1], content)
                if succeeded
                else ("failed", {}, content)
            )
        return outcomes

    def owners(self):
        return [row for row in self.ledger if row["brother_id"] == row["id"]]

    def record_download(self, row, outcome, owner, content):
        row.update(
            outcome=outcome, status="download_success" if owner else "download_failed"
        )
        if owner:
            row.update(
                brother_id=owner["id"],
                file_md5=owner["file_md5"],
                video_path=owner["video_path"],
            )
        if outcome != "reused":
            row.update(
                file_size=len(content), download_count=(row["download_count"] or 0) + 1
            )

    def download_claimed_urls(self):
        claimed = sorted(
            (row for row in self.ledger if row["status"] == "downloading"),
            key=DATE_ID_SORT_KEY,
        )
        for row, result in zip(claimed, self.download(claimed, self.owners())):
            self.record_download(row, *result)
        return claimed

    def match(self, tasks):
        """Return ``(outcome, label)`` for each match task."""
        labels_by_md5, outcomes = {}, []
        for row in sorted(self.ledger, key=itemgetter("id")):
            if row["status"] == "query_success" and row["match_meta"] is not None:
                labels_by_md5.setdefault(row["file_md5"], row["match_meta"])
        for task in tasks:
            if task["file_md5"] is not None and task["file_md5"] in labels_by_md5:
                outcomes.append(("reused", labels_by_md5[task["file_md5"]]))
            elif not (features := fingerprint(self.media.get(task["video_path"]))):
                outcomes.append(("invalid", None))
            elif (label := self.index.best(features)[0]) is None:
                outcomes.append(("unmatched", None))
            else:
                outcomes.append(("matched", label))
                labels_by_md5[task["file_md5"]] = label
        return outcomes

    def record_match(self, row, outcome, label):
        is_valid = outcome != "invalid"
        row.update(
            outcome=outcome,
            is_valid_file=is_valid,
            status="query_success" if is_valid else "query_failed",
        )
        if is_valid:
            row["match_meta"] = label
        if outcome != "reused":
            row["query_count"] = (row["query_count"] or 0) + 1

    def match_downloaded_urls(self):
        rows = [
            row for row in self.ledger if row["status"] in ("download_success", "query")
        ]
        rows.sort(key=itemgetter("id"))
        for row, result in zip(rows, self.match(rows)):
            self.record_match(row, *result)
        return rows

    def resolve_urls(self):
        max_date = max((row["url_date"] for row in self.ledger), default=None)
        for row in self.ledger:
            within_size_limit = (
                row["file_size"] is not None and row["file_size"] <= 52_428_800
            )
            retry = (
                row["status"] == "download_failed"
                and within_size_limit
                and (max_date - row["url_date"]).days <= 10
            )
            if (
                row["is_valid_url"]
                and row["domain"] in PUBLISHERS
                and (row["status"] == "new" or retry)
            ):
                row["status"] = "downloading"
            if row["status"] == "query_failed" and NOW - row["created_at"] < timedelta(
                60
            ):
                row["status"] = "query"
        self.download_claimed_urls()
        self.match_downloaded_urls()
        return self.ledger

    def ingest(self, days, gated):
        results = []
        for day in days:
            names = self.lists.get(("ReferenceCreative", day), ())
            rows = [
                self.ingest_file(day, name) | {"number": number}
                for number, name in enumerate(names, 1)
            ]
            failures = sum(row["match_meta"] is None for row in rows)
            released = not (gated and len(rows) > 200 and failures / len(rows) > 0.02)
            results += [row | {"released": released} for row in rows]
            self.alerts.add(
                (
                    day,
                    (
                        "list_missing"
                        if not rows
                        else "creatives_delivered" if released else "day_held"
                    ),
                )
            )
            if rows:
                self.day_writes["creative", day] = (
                    "delivered" if released else "held",
                    len(rows),
                )
        return results

    def ingest_file(self, day, name):
        row = {"video_date": day, "filename": name, "match_meta": None}
        source = self.media.get(f"ReferenceCreative/{day:%Y_%m/%Y%m%d}/{name}")
        local = self.media.get(f"reference/{day:%Y_%m/%Y%m%d}/meta/{name}")
        valid_copies = [
            content
            for content in (local, source)
            if content is not None and md5(content) == name[:32]
        ]
        if source is None or not valid_copies:
            return row | {"status": "no_exists" if source is None else "md5_err"}
        if not fingerprint(valid_copies[0]):
            return row | {"status": "dna_err"}
        label, overlap = self.index.match_or_register(
            content_id(name[:32]), fingerprint(valid_copies[0])
        )
        return row | {
            "status": "dna_ok" if overlap else "insert_ok",
            "match_meta": label,
        }

    def unrecorded_creative_days(self, days):
        return sorted(
            set(days) - {row["video_date"] for row in self.table("creative_days")}
        )

    def ingest_creatives(self):
        return self.ingest(
            self.unrecorded_creative_days(recent_days(0, 3))[::-1], gated=True
        )

    def ingest_creatives_manual(self):
        listed_days = self.listed_days("ReferenceCreative")
        held_days = {
            row["video_date"]
            for row in self.table("creative_days")
            if row["status"] is False
        }
        return self.ingest(
            sorted({*self.unrecorded_creative_days(listed_days), *held_days}),
            gated=False,
        )

    def backfill_unmatched(self):
        updates_by_md5 = {}
        for row in sorted(self.ledger, key=DATE_ID_SORT_KEY):
            digest = row["file_md5"]
            is_unmatched = (
                row["status"] == "query_success" and row["match_meta"] is None
            )
            if (
                is_unmatched
                and digest is not None
                and digest not in updates_by_md5
                and row["url_date"] <= NOW.date()
            ):
                updates_by_md5[digest] = {"outcome": "error"}
                if features := fingerprint(self.media.get(row["video_path"])):
                    label, overlap = self.index.match_or_register(
                        content_id(digest), features
                    )
                    updates_by_md5[digest] = {
                        "outcome": "matched" if overlap else "registered",
                        "match_meta": label,
                    }
        affected_rows = [
            row for row in self.ledger if row["file_md5"] in updates_by_md5
        ]
        for row in affected_rows:
            row.update(updates_by_md5[row["file_md5"]])
        return affected_rows

    def propagate_labels(self):
        creatives = sorted(self.table("creative_ledger"), key=itemgetter("id"))
        labelled = [
            row
            for row in creatives
            if row["status"] in ("dna_ok", "insert_ok")
            and row["match_meta"] is not None
        ]
        labels_by_md5 = {row["filename"][:32]: row["match_meta"] for row in labelled}
        for row in self.ledger:
            row["match_meta"] = labels_by_md5.get(row["file_md5"], row["match_meta"])

    def daily_return(self):
        """Record result deliveries and return the set of published days."""
        statuses = {row["daily"]: row["status"] for row in self.table("return_days")}
        days = {
            day
            for day in statuses
            if statuses[day] in ("export_ok", "upload_err") and day >= date(2024, 3, 5)
        }
        days |= set(recent_days(49, 55)) - set(statuses)
        n_files = Counter(
            day
            for day, _ in {(row["url_date"], row["csv_file"]) for row in self.ledger}
            if day in days
        )
        for day, count in n_files.items():
            self.day_writes["return", day] = ("upload_ok", count)
            self.alerts.add((day, "results_delivered"))
        return set(n_files)

    def daily_cycle(self):
        registered_labels = set()
        rows_by_day = defaultdict(list)
        for stage in (
            self.daily_input,
            self.resolve_urls,
            self.ingest_creatives,
            self.backfill_unmatched,
        ):
            n_entries = len(self.index.entries)
            stage()
            registered_labels.update(
                label for label, _ in self.index.entries[n_entries:]
            )
            self.index = self.index.stored()
        published_days = self.daily_return()
        for row in self.ledger:
            rows_by_day[row["url_date"]].append(row)
        for day, rows in rows_by_day.items():
            statuses = [row["status"] for row in rows]
            labels = [
                row["match_meta"] for row in rows if row["match_meta"] is not None
            ]
            n_failed = statuses.count("download_failed") + statuses.count(
                "query_failed"
            )
            distinct_counts = len(set(labels)), len(registered_labels & set(labels))
            yield day, len(rows), statuses.count("new"), n_failed, len(
                labels
            ), *distinct_counts, day in published_days

    def tasks(self, *queues):
        """Yield deduplicated tasks in message ID order, keeping only JSON objects with an integer ``id``."""
        bodies = {
            row["message_id"]: row["body"]
            for row in self.table("task_messages")
            if row["queue_name"] in queues
        }
        for message_id, body in sorted(bodies.items()):
            try:
                task = json.loads(body or "")
            except ValueError:
                continue
            if (
                isinstance(task, dict)
                and type(task.get("id")) is int
                and -(2**63) <= task["id"] < 2**63
            ):
                yield task | {"message_id": message_id, "url_id": task["id"]}

    def stream_download(self):
        tasks = []
        rows_by_id = {row["id"]: row for row in self.ledger}
        for task in self.tasks("download", "download_retry"):
            if set("csv_file csv_file_number date domain filename url".split()) <= set(
                task
            ) and parse_day(task["date"]):
                str_fields = {
                    key: value if isinstance(value, str) else None
                    for key, value in task.items()
                }
                count = task.get("download_count")
                task.update(
                    url=str_fields["url"],
                    domain=str_fields["domain"],
                    file_name=str_fields["filename"],
                )
                task.update(
                    download_count=count if type(count) is int and count < 2**31 else 0
                )
                tasks.append(task | {"url_date": parse_day(task["date"])})
        for task, (outcome, owner, content) in zip(
            tasks, self.download(tasks, self.owners())
        ):
            task.update(
                outcome=outcome,
                brother_id=owner.get("id"),
                file_md5=owner.get("file_md5"),
            )
            task["video_path"] = owner.get("video_path")
            if task["id"] in rows_by_id:
                self.record_download(rows_by_id[task["id"]], outcome, owner, content)
        return tasks

    def stream_match(self):
        rows_by_id = {row["id"]: row for row in self.ledger}
        tasks = [
            task
            for task in self.tasks("match")
            if isinstance(task.get("file_md5"), str)
            and isinstance(task.get("video_path"), str)
        ]
        for task, (outcome, label) in zip(tasks, self.match(tasks)):
            task.update(outcome=outcome, match_meta=label)
            if task["id"] in rows_by_id:
                self.record_match(rows_by_id[task["id"]], outcome, label)
        return tasks

    def stream_download_to_label(self):
        downloader = ReferenceModel(self.snapshot)
        downloads = {task["message_id"]: task for task in downloader.stream_download()}
        self.media = downloader.media
        tasks = {task["message_id"]: task for task in self.tasks("match")}
        tasks |= {
            message_id: task
            for message_id, task in downloads.items()
            if task["outcome"] != "failed"
        }
        valid_ids = [
            n
            for n in sorted(tasks)
            if all(type(tasks[n].get(key)) is str for key in ("file_md5", "video_path"))
        ]
        matches = dict(zip(valid_ids, self.match(map(tasks.get, valid_ids))))
        for message_id, queue in {
            row["message_id"]: row["queue_name"] for row in self.table("task_messages")
        }.items():
            download_outcome = (
                None
                if queue == "match"
                else downloads.get(message_id, {}).get("outcome", "quarantined")
            )
            match_result = matches.get(
                message_id,
                (
                    (
                        None
                        if download_outcome in ("failed", "quarantined")
                        else "quarantined"
                    ),
                    None,
                ),
            )
            task = (
                tasks[message_id]
                if message_id in matches
                else downloads.get(message_id, {})
            )
            yield message_id, queue, task.get("id"), download_outcome, *match_result
