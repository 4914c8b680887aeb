"""Build snapshots for tests. All URLs, files and malformed inputs are synthetic."""

import csv
import gzip
import io
import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from reeltrace import schemas
from tests.model import content_id, fingerprint, md5

TODAY = date(2024, 4, 30)
EARLIER = datetime(2024, 4, 1, tzinfo=UTC)

TABLES = (
    *schemas.CORE_TABLES,
    schemas.FEED_FILES,
    schemas.LIST_LINES,
    schemas.FETCH_RESPONSES,
    schemas.TASK_MESSAGES,
    schemas.MATCHER_RESULTS,
)
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
FEED_HEADER = ("ad_idc", "url", "filename", "publisher_name")


def write_table(path, table, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_snapshot(folder, **tables):
    """Write every snapshot table as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        write_table(folder / f"{table.name}.parquet", table, tables.pop(table.name, []))
    assert not tables
    return str(folder)


def days_ago(days):
    return TODAY - timedelta(days)


def url_row(number, **values):
    row = dict.fromkeys(schemas.URL_LEDGER.types) | {
        "id": number,
        "ad_idc": f"ad{number}",
        "url": f"cdn.example/{number}.mp4",
        "file_name": f"creative_{number}.mp4",
        "domain": "pub0.example",
        "url_date": days_ago(1),
        "csv_file": "feed.csv.gz",
        "csv_file_number": number,
        "status": "new",
        "is_valid_url": True,
        "is_valid_file": True,
        "is_ingested": False,
        "created_at": EARLIER,
        "updated_at": EARLIER,
    }
    return (
        row
        | dict.fromkeys(["brother_id", "download_count", "query_count", "file_size"], 0)
        | values
    )


def clip(first, last):
    """Return media content with one feature for each number from ``first`` to ``last``, inclusive."""
    return " ".join(f"f{number}" for number in range(first, last + 5)).encode()


def media(path, content, modified_at=EARLIER):
    return {"file_path": path, "modified_at": modified_at, "content": content}


def make_index_entry(label, content):
    return {"label": label, "hashes": sorted(fingerprint(content))}


def response(url, content, exit_code=0, elapsed_ms=10):
    return {
        "url": url,
        "exit_code": exit_code,
        "elapsed_ms": elapsed_ms,
        "content": content,
    }


def make_feed_file(day, name, records, header=FEED_HEADER, newline="\n"):
    text = io.StringIO(newline="")
    for record in [header, *records]:
        line = io.StringIO(newline="")
        csv.writer(line).writerow(record)
        text.write(line.getvalue().removesuffix("\r\n") + newline)
    content = text.getvalue().encode()
    file_bytes = gzip.compress(content, mtime=0) if name.endswith(".gz") else content
    return {
        "folder_day": day,
        "csv_file": name,
        "modified_at": EARLIER,
        "content": file_bytes,
    }


def make_feed_from_keys(day, name, keys):
    return make_feed_file(
        day,
        name,
        [
            (key, f"cdn.example/{key}", f"creative_{key}.mp4", "pub0.example")
            for key in keys
        ],
    )


def make_list_lines(root_dir, day, lines):
    return [
        {
            "root_dir": root_dir,
            "folder_day": day,
            "line_no": 3 * number + 1,
            "line_text": line,
        }
        for number, line in enumerate(lines)
    ]


def make_manifest(day, feeds):
    return make_list_lines(
        "DailyInput",
        day,
        [f"{feed['csv_file']}  {md5(feed['content'])}" for feed in feeds],
    )


def make_creative_delivery(day, contents):
    """Return the list lines and source files for a valid creative delivery."""
    names = [f"{md5(content)}_{number}.mp4" for number, content in enumerate(contents)]
    files = [
        media(f"ReferenceCreative/{day:%Y_%m/%Y%m%d}/{name}", data)
        for name, data in zip(names, contents)
    ]
    return make_list_lines("ReferenceCreative", day, names), files


def make_day_record(number, /, **values):
    return {
        "id": number,
        "local_dir": "/data",
        "num": 1,
        "created_at": EARLIER,
        "updated_at": EARLIER,
    } | values


def message(number, queue, body, sent_at=EARLIER):
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"message_id": number, "queue_name": queue, "sent_at": sent_at, "body": text}


def make_download_task(row, **values):
    task = {
        key: row[key]
        for key in (
            "id",
            "url",
            "domain",
            "csv_file",
            "csv_file_number",
            "download_count",
        )
    }
    return (
        task
        | {"filename": row["file_name"], "date": f"{row['url_date']:%Y%m%d}"}
        | values
    )


def generate_edge_case_tables(seed):
    """Generate small, low-cardinality tables that exercise key collisions, nulls and each rule's boundary values."""
    return _EdgeCaseGenerator(random.Random(seed)).tables()


class _EdgeCaseGenerator:
    NAMES = (
        None,
        "",
        "123456.mp4",
        "1234567.mp4",
        "广告片.flv",
        'a "b", c\r\nd.mp4',
        " padded name.mp4 ",
        "null",
    )
    PUBLISHERS = (
        None,
        "",
        "pub0.example",
        "pub0.example",
        "pub1.example",
        "pub0.example ",
        "../x",
        "PUB0.EXAMPLE",
    )
    FEED_NAMES = (
        "a.csv.gz",
        "a.csv.gz",
        "b.csv.gz",
        "plain.csv",
        "nodot",
        "",
        "..",
        "x/y.csv.gz",
        ".h:%2F é.csv.gz",
    )
    STATUSES = (
        "new downloading downloading download_failed download_success query query_success query_success query_failed"
    ).split()
    ENDINGS = (
        "",
        ".mp4",
        ".mp4?x=1",
        ".flv?r=/b.mp4?y=2",
        ".bin?x=1",
        "/?x=1",
        "\r.mp4?x\n/c.mp4?z",
        ".MP4?\\",
    )

    def __init__(self, rng):
        self.random, self.one = rng, rng.choice
        starts = [rng.randrange(160) for _ in range(45)]
        self.contents = [
            clip(start, start + self.one([0, 3, 9, 9, 9, 22, 40])) for start in starts
        ]
        self.contents += [
            content.replace(b" ", b"\t\r\n") for content in self.contents[:4]
        ]
        self.contents += [b"black " * 7 + content for content in self.contents[4:16]]
        self.contents += [
            b"",
            b"a b c d",
            b"\xff\xfe a b c d e f",
            "é b c\x0bd e f  g".encode(),
        ]
        self.urls = [
            "",
            *(
                f"h{number}.example/a{suffix}"
                for number in range(5)
                for suffix in self.ENDINGS
            ),
        ]
        self.downloads = {
            f"video/old/{number}": self.one([*self.contents, None])
            for number in range(70)
        }
        self.index = {
            content_id(md5(content)): content
            for content in rng.sample(self.contents[:45], 5)
        }
        self.index |= {"twin": self.one(list(self.index.values()))}

    def tables(self):
        ledger = [self.url(number) for number in self.random.sample(range(1, 900), 500)]
        feeds, manifests = self.feeds(ledger)
        creative_lines, creatives = self.creatives()
        index = [
            make_index_entry(label, content) for label, content in self.index.items()
        ]
        index[0]["hashes"] += [None, *index[0]["hashes"]]
        index += [{"label": "null", "hashes": None}, {"label": "none", "hashes": []}]
        index += [{"label": content_id(md5(self.contents[50])), "hashes": [None]}]
        downloaded_files = [
            media(path, content, self.time())
            for path, content in self.downloads.items()
        ]
        reachable_urls = self.random.sample(
            [*self.urls, "h0.example/a.bin", "h1.example/a.flv?r=/b.mp4"], 36
        )
        return {
            "url_ledger": ledger,
            "feed_files": feeds,
            "list_lines": self.shuffled(manifests + creative_lines),
            "media_files": downloaded_files + creatives,
            "fingerprint_index": index,
            "fetch_responses": [self.response(url) for url in reachable_urls],
            "creative_ledger": [self.creative_row(number) for number in range(1, 60)],
            "task_messages": self.with_repeats(
                [self.message(number, ledger) for number in range(300)]
            ),
            "matcher_results": self.with_repeats(
                [self.matcher_run(number) for number in range(200)]
            ),
            **self.day_ledgers(feeds),
        }

    def shuffled(self, rows):
        return self.random.sample(rows, len(rows))

    def with_repeats(self, rows):
        return self.shuffled(rows + self.random.choices(rows, k=40))

    def time(self):
        timestamp = datetime(2024, 4, 30, 12, tzinfo=UTC) - timedelta(
            self.one([0, 1, 30, 60, 90])
        )
        return timestamp + timedelta(microseconds=self.one([-1, 0, 1]))

    def label(self):
        return self.one([None] * 12 + [*self.index, "retired", ""])

    def url(self, number):
        path = self.one([*self.downloads, "video/gone", None])
        digest = md5(self.downloads.get(path) or b"")
        return url_row(
            number,
            url=self.one(self.urls),
            file_name=self.one(
                [*self.NAMES, *(f"seldom_used_{n}.mp4" for n in range(12))]
            ),
            domain=self.one(self.PUBLISHERS),
            url_date=days_ago(
                self.one([-1, 1, 9, 10, 48, 49, 50, 55, 56, 57, 61, 62, 110, 122, 183])
            ),
            csv_file=self.one(self.FEED_NAMES),
            csv_file_number=self.one([1, 2, 9_999, 10_000, number]),
            status=self.one(self.STATUSES),
            brother_id=self.one([0, 0, 0, 0, None, number, number + 1, number - 1]),
            video_path=path,
            file_md5=self.one([digest] * 5 + [None, md5(self.one(self.contents))]),
            file_size=self.one([None, 0, 7, 52_428_800, 52_428_801]),
            download_speed=self.one([None, 0, 5, 80]),
            download_count=self.one([None, 0, 1, 4, 5, 6]),
            query_count=self.one([None, 0, 2]),
            match_meta=self.label(),
            feature_dir=self.one([None, "", f"features/{number}"]),
            is_valid_url=self.random.random() < 0.9,
            is_valid_file=self.random.random() < 0.8,
            created_at=self.time(),
            updated_at=self.time(),
        )

    def response(self, url):
        content = self.one([*self.contents, None, None, b"", b"x " * 1_500])
        return response(
            url, content, self.one([0, 0, 0, 4, None]), self.one([None, 0, -3, 7, 500])
        )

    def feeds(self, ledger):
        feeds, lines = [], []
        for day in map(days_ago, [-1, *range(9), 40]):
            stems = self.random.sample(
                [f"url_{day:%Y%m%d}-", "url_20240231-", "_x", "é-", "Z20240101-a-"], 4
            )
            day_feeds = [
                self.feed(day, f"{stem}1.csv{self.one(['', '.gz'])}", ledger)
                for stem in stems
            ]
            entries = [
                f" {feed['csv_file']}\t{md5(feed['content'])}\r"
                for feed in day_feeds[self.one([0, 1]) :]
            ]
            bad_entries = self.one(
                [[]] * 9
                + [
                    ["lonely"],
                    ["gone.csv 00"],
                    [entries[0].upper()],
                    [f"{entries[0][:-2]}x"],
                ]
            )
            feeds += day_feeds
            lines += make_list_lines(
                "DailyInput",
                day,
                self.one(
                    [[*entries, " \r", *bad_entries, entries[0]]] * 9 + [[], [""]]
                ),
            )
        return feeds, lines

    def feed(self, day, name, ledger):
        header = self.shuffled([*FEED_HEADER, *self.one([(), ("slot",)])])[
            self.one([0] * 15 + [1]) :
        ]
        keys = [f"{day}{name}{number}" for number in range(self.one([0, 1, 3, 12]))]
        keys += [
            f"shared{self.random.randrange(30)}" for _ in range(self.one([0, 1, 2]))
        ]
        keys += self.one([[]] * 12 + [[""], [ledger[0]["ad_idc"]]])
        records = []
        for key in keys:
            values = (
                key,
                self.one(self.urls),
                self.one(self.NAMES),
                self.one(self.PUBLISHERS),
            )
            record = [dict(zip(FEED_HEADER, values)).get(column) for column in header]
            truncated = (
                record[: header.index("ad_idc") + 1] if "ad_idc" in header else record
            )
            records += self.one(
                [[record]] * 5 + [[[], record], [[*record, "x"]], [truncated]]
            )
        feed = make_feed_file(day, name, records, header, self.one(["\n", "\r\n"]))
        if self.random.random() < 0.1:
            feed["content"] = (
                feed["content"][:-5]
                if name.endswith(".gz")
                else feed["content"] + b"\xc3"
            )
        return feed

    def creatives(self):
        lines, files = [], {}
        for day in map(days_ago, [0, 1, 2, 3, 8, 20]):
            names = [" \t"]
            for _ in range(self.one([0, 8, 20, 20, 210])):
                content = self.one(self.contents)
                name = self.one(
                    [md5(content)] * 12 + [md5(content).upper(), "short"]
                ) + self.one([".mp4", " é.flv"])
                names.append(self.one(["{}", "{}", " {}\r"]).format(name))
                for folder, odds in (
                    ("ReferenceCreative/{}", 12),
                    ("reference/{}/meta", 1),
                ):
                    if self.random.randrange(odds + 1):
                        path = folder.format(f"{day:%Y_%m/%Y%m%d}") + "/" + name
                        files[path] = media(
                            path,
                            self.one([content] * 8 + [None, content + b" x"]),
                            self.time(),
                        )
            lines += make_list_lines("ReferenceCreative", day, names)
        return lines, list(files.values())

    def creative_row(self, number):
        return make_day_record(
            number,
            video_date=self.one([None, *map(days_ago, [0, 2, 8, 51])]),
            number=self.one([1, 2, 3, 4, 5, 6, 4_095, 4_096]),
            filename=self.one(
                [md5(self.one(self.contents)) + ".mp4", 'odd, "name"\n', ""]
            ),
            video_path="somewhere",
            status=self.one(
                "new dna_ok dna_ok insert_ok no_exists md5_err dna_err".split()
            ),
            match_meta=self.one([None, *self.index]),
        )

    def day_ledgers(self, feeds):
        def pick_file_names(day):
            feed_names = [
                feed["csv_file"] for feed in feeds if feed["folder_day"] == day
            ]
            return self.one(
                [
                    None,
                    "",
                    ",".join(feed_names),
                    ",".join([*feed_names[:2], " ", "gone.csv", *feed_names[:1]]),
                ]
            )

        def pick_timestamps(*columns):
            return {
                column: self.one([None, 0, int(self.time().timestamp())])
                for column in columns
            }

        def make_base_record(number, day):
            return make_day_record(
                number,
                daily=day,
                files=pick_file_names(day),
                local_dir=self.one(["", "/d", "/d/"]),
            )

        def sample_days(ages, count):
            return enumerate(map(days_ago, self.random.sample(ages, count)), 1)

        return {
            "input_days": [
                make_base_record(number, day)
                | pick_timestamps("dl_start", "dl_end", "im_start", "im_end")
                | {
                    "im_files": pick_file_names(day),
                    "status": self.one(
                        ["new", "download_ok", "import_ok", "import_err"]
                    ),
                }
                for number, day in sample_days([-1, *range(9)], 5)
            ],
            "return_days": [
                make_base_record(number, day)
                | pick_timestamps("ex_start", "ex_end", "ul_start", "ul_end")
                | {
                    "ul_files": pick_file_names(day),
                    "status": self.one(
                        ["export_ok", "upload_ok", "upload_err", "export_err"]
                    ),
                }
                for number, day in sample_days(
                    [1, 48, 49, 50, 51, 55, 56, 57, 61, 62], 7
                )
            ],
            "creative_days": [
                make_day_record(
                    number,
                    video_date=days_ago(self.one([1, 3, 8, 9])),
                    status=self.one([None, True, False]),
                )
                for number in range(1, 5)
            ],
        }

    def message(self, number, ledger):
        queue = self.one(["download", "download_retry", "match"])
        row = self.url(self.one(ledger[:40])["id"])
        task = make_download_task(row)
        if queue == "match":
            task = {
                key: row[key]
                for key in ("id", "file_md5", "video_path", "csv_file", "feature_dir")
            }
        if self.random.random() < 0.25:
            task[self.one(list(task))] = self.one(
                [None, "7", 7.0, 2**40, 2**63, -5, True, [], "20240231", 20240101]
            )
        if self.random.random() < 0.08:
            task = dict(self.random.sample(list(task.items()), 4))
        text = json.dumps(task)
        body = self.one(
            [text] * 40
            + [None, "", "null", "{}", text[:-1], f"[{text}]", f"{text} x", '"id"']
        )
        sent_at = EARLIER + timedelta(
            minutes=30 * self.random.randrange(8), microseconds=self.one([0, 0, 1, -1])
        )
        return message(number, queue, body, sent_at)

    def matcher_run(self, number):
        outputs = [
            None,
            "",
            "video_name = a\r\nvideo_name = b",
            "x video_name = ",
            "video_name=",
            "VIDEO_NAME = a",
        ]
        return {
            "run_id": number,
            "url_id": self.random.randrange(80),
            "step": self.one(["create_dna", "query_dna", "query_dna", "other"]),
            "exit_code": self.one([0, 0, 0, 202, 201, 1, None]),
            "output_text": self.one([*outputs, f"video_name = {number} "]),
            "finished_at": self.time(),
        }
