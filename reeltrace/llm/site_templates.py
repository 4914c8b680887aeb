"""Main-text extraction that learns each site's template from the site's own pages.

Every element subtree is hashed, Spark counts the hashes per host, and subtrees that recur on many of a host's pages
are removed. Frequency can't detect boilerplate that changes from page to page, such as adverts and reader comments,
or boilerplate on hosts with very few pages, so elements whose markup identifies them as boilerplate are removed too.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.html_outline import Outline, text_digest
from reeltrace.llm.staging import stored, workspace
from reeltrace.llm.texts import sanitize_text
from reeltrace.llm.url_filter import url_host
from reeltrace.operators.skew import with_join_hint, lookup_join, broadcast_size_sql
from reeltrace.runtime import exprs
from reeltrace.sources.batches import Record, flat_map, map_partitions

# Sentinel added to every page's subtree hashes, so its count is the host's page count.
_ANY_PAGE = 0
_CACHED_TEMPLATES = 128


@dataclass(frozen=True)
class TemplateRule:
    """A template subtree must appear on at least ``min_pages`` and at least ``min_percent`` of its host's pages.

    ``min_percent`` is low because sites rotate through many menus and adverts. A subtree that could also be content
    must appear on ``content_percent`` of the pages. Pages are deduplicated by main text, so copies of an article
    aren't mistaken for the template.
    """

    min_pages: int = 3
    min_percent: int = 1
    content_percent: int = 50


def find_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return the ``recurring`` and ``pervasive`` subtree hashes for each ``host`` that has a template.

    Each list's length is at most 100 / ``min_percent`` times the host's average subtree count per page. Counts are
    keyed by host and hash and partially aggregated in each task, so any amount of skew by host is tolerated.
    """

    def hash_subtrees(page: Record) -> Iterator[Record]:
        outline = Outline(page["html"])
        digests = {_ANY_PAGE, *(subtree.digest for subtree, _ in outline.candidates())}
        yield {
            "host": page["host"],
            "content": text_digest(outline.main_text()),
            "subtrees": sorted(digests),
        }

    pages_with_host = _with_host(pages).where("host IS NOT NULL").select("host", "html")
    hashed = flat_map(
        pages_with_host,
        hash_subtrees,
        "host STRING, content BIGINT, subtrees ARRAY<BIGINT>",
    )
    counts = (
        hashed.groupBy("host", "content")
        .agg(*exprs("min(subtrees) AS subtrees"))
        .selectExpr("host", "explode(subtrees) AS subtree")
        .groupBy("host", "subtree")
        .agg(*exprs("count(*) AS n_pages"))
    )
    with workspace(pages.sparkSession) as stage:
        counts = stage(counts.where(f"n_pages >= {rule.min_pages}"))
        totals = counts.where(f"subtree = {_ANY_PAGE}").selectExpr(
            "host", "n_pages AS host_pages"
        )
        is_frequent = f"100 * n_pages >= {rule.min_percent} * host_pages"
        recurring = lookup_join(
            counts.where(f"subtree != {_ANY_PAGE}"),
            totals,
            "host",
            how="inner",
            where=is_frequent,
        )
        pervasive_sql = f"collect_list(IF(100 * n_pages >= {rule.content_percent} * host_pages, subtree, NULL))"
        aggregates = exprs(
            "collect_list(subtree) AS recurring", f"{pervasive_sql} AS pervasive"
        )
        return stored(recurring.groupBy("host").agg(*aggregates))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_template_subtrees``.

    The text is the page's remaining blocks joined by spaces, with character references decoded and whitespace
    collapsed. ``templates`` defaults to the result of :func:`find_templates` on the same pages. Templates are
    broadcast if small enough; otherwise the join is one that adaptive query execution can split.

    Null or empty HTML gives empty text, long pages are not truncated, and malformed markup is parsed on a best-effort
    basis. A page whose URL is null or has no host has no template. Duplicate rows and null ids are kept, other
    columns are ignored, and an empty table gives an empty result.
    """

    def extract_partition(rows: Iterator[Record]) -> Iterator[Record]:
        parse_template = lru_cache(_CACHED_TEMPLATES)(
            lambda payload: [set(digests) for digests in json.loads(payload)]
        )
        for page in rows:
            outline, (recurring, pervasive) = Outline(page.pop("html")), parse_template(
                page.pop("template") or "[[], []]"
            )
            template = [
                subtree
                for subtree, could_be_content in outline.candidates()
                if subtree.digest in (pervasive if could_be_content else recurring)
            ]
            yield page | {
                "text": outline.main_text(template),
                "n_template_subtrees": len(template),
            }

    # Serialize each template as JSON so it is parsed once and cached, not converted element by element for every page.
    templates = find_templates(pages) if templates is None else templates
    serialized = templates.selectExpr(
        "host", "to_json(array(recurring, pervasive)) AS template"
    )
    joined = lookup_join(
        _with_host(pages),
        with_join_hint(
            serialized,
            serialized.agg(*exprs(broadcast_size_sql(serialized))).first()[0],
        ),
        "host",
    )
    page_id_type = pages.schema["page_id"].dataType.simpleString()
    return map_partitions(
        joined,
        extract_partition,
        f"page_id {page_id_type}, url STRING, text STRING, n_template_subtrees BIGINT",
    )


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.make_valid_utf8("url")
    host = F.nullif(url_host(url), F.lit(""))
    return pages.select(
        "page_id",
        url.alias("url"),
        host.alias("host"),
        sanitize_text("html").alias("html"),
    )
