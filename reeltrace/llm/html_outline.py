"""Parse an HTML page into text blocks, with a hash and markup-derived flags for each element subtree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser
from itertools import accumulate

from xxhash import xxh3_64, xxh3_64_digest

# Elements that delimit a text block. Box tags are generic containers that only group other content.
_BOX_TAGS = frozenset("div section center".split())
_BLOCK_TAGS = _BOX_TAGS | frozenset(
    """html body main article aside nav header footer form fieldset dialog menu search address details summary
    h1 h2 h3 h4 h5 h6 hgroup p pre blockquote figure figcaption ul ol li dl dt dd
    table caption thead tbody tfoot tr td th legend""".split()
)
# Elements without an end tag, and elements whose content is not part of the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video select textarea button".split()
)
# Maps a start tag to the open elements it implicitly closes (their end tag is optional). Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, ARIA roles and class/id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu search".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead topbar footer sidebar aside widget
    notice cookie cookies consent banner popup modal newsletter subscribe ad ads advert adverts advertisement
    advertising sponsor sponsored promo share sharing social related recommended comment comments replies""".split()
)
# Position and structure words, ignored when matching a class or id. Any other extra word prevents a boilerplate match.
_LAYOUT_WORDS = frozenset(
    """site page post posts entry article articles main global primary secondary top bottom left right mobile sticky
    bar box block area section container wrapper wrap inner panel slot unit list item items links buttons icons
    form signup user reader""".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Outside a marked article, a block with at least this fraction of its characters in links is treated as a menu.
_MENU_LINK_DENSITY = 0.8


@dataclass(slots=True)
class Subtree:
    """A block element spanning the text blocks ``first ... end - 1``."""

    tag: str
    first: int
    is_furniture: bool
    is_article: bool
    is_main: bool
    end: int = 0
    digest: int = 0
    is_leaf: bool = True
    has_title: bool = False
    has_main: bool = False

    def covers(self, other: Subtree) -> bool:
        return self.first <= other.first and other.end <= self.end


class Outline:
    """A parsed page. Subtrees are listed in post-order, so children come before their parents."""

    def __init__(self, html: str) -> None:
        parser = _Parser()
        parser.feed(html)
        parser.close()
        self.blocks = parser.blocks
        self.subtrees = parser.subtrees
        self._is_menu = parser.is_menu

    def candidates(self) -> Iterator[tuple[Subtree, bool]]:
        """Yield each subtree that may belong to the site template, with a flag for whether it could also be content.

        Articles quote and copy each other, so a marked article, its ancestors and its prose are excluded. A container
        inside an article, a single paragraph or the bulk of a page is flagged as needing stronger evidence.
        """
        char_offsets = self._running_chars(self._is_content)
        article_block_counts = list(
            accumulate(self._covered(self._articles), initial=0)
        )
        article_chars = sum(
            char_offsets[article.end] - char_offsets[article.first]
            for article in self._articles
        )
        for subtree in self.subtrees:
            subtree_chars = char_offsets[subtree.end] - char_offsets[subtree.first]
            if (
                article_block_counts[subtree.end] == article_block_counts[subtree.first]
                or not subtree_chars
            ):
                yield subtree, subtree_chars > 0 and (
                    subtree.is_leaf or 2 * subtree_chars >= char_offsets[-1]
                )
            elif (
                subtree.tag in _BOX_TAGS
                and 2 * subtree_chars < article_chars
                and not subtree.is_article
            ):
                yield subtree, True

    def main_text(self, template: Iterable[Subtree] = ()) -> str:
        """Return the article text in page order, excluding the ``template`` subtrees and marked boilerplate."""
        mask = [
            content and not in_template
            for content, in_template in zip(self._is_content, self._covered(template))
        ]
        if not (scope := self._articles):
            mask = [keep and not is_menu for keep, is_menu in zip(mask, self._is_menu)]
            scope = [
                node
                for node in self.subtrees
                if node.is_main and any(mask[node.first : node.end])
            ]
        if scope:
            mask = [
                keep and in_scope for keep, in_scope in zip(mask, self._covered(scope))
            ]
        return " ".join(block for block, keep in zip(self.blocks, mask) if keep)

    @cached_property
    def _is_content(self) -> list[bool]:
        """A mask of the blocks that are outside all boilerplate.

        A boilerplate-like element that contains ``main`` is treated as a page wrapper, as is a form that contains the
        title. Headings in an article's own header also count as content.
        """
        in_article = self._covered(node for node in self.subtrees if node.is_article)
        is_heading = self._covered(
            node for node in self.subtrees if node.tag in _HEADINGS
        )
        boilerplate, article_headers = [], []
        for node in self.subtrees:
            is_page_wrapper = node.has_main or (
                node.has_title and (node.tag == "form" or node.is_article)
            )
            if node.is_furniture and not is_page_wrapper:
                is_header = (
                    (node.tag == "header" or node.has_title)
                    and not node.is_article
                    and in_article[node.first]
                )
                (article_headers if is_header else boilerplate).append(node)
        flags = zip(
            self._covered(boilerplate), self._covered(article_headers), is_heading
        )
        return [
            not in_boilerplate and (heading or not in_header)
            for in_boilerplate, in_header, heading in flags
        ]

    @cached_property
    def _articles(self) -> list[Subtree]:
        """The elements marked as articles that are outside all boilerplate."""
        offsets = self._running_chars(self._is_content)
        return [
            node
            for node in self.subtrees
            if node.is_article and offsets[node.end] > offsets[node.first]
        ]

    def _covered(self, subtrees: Iterable[Subtree]) -> list[bool]:
        deltas = [0] * (len(self.blocks) + 1)
        for subtree in subtrees:
            deltas[subtree.first] += 1
            deltas[subtree.end] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]

    def _running_chars(self, mask: list[bool]) -> list[int]:
        return list(
            accumulate(
                (len(block) * keep for block, keep in zip(self.blocks, mask)), initial=0
            )
        )


def text_digest(text: str) -> int:
    return int.from_bytes(xxh3_64_digest(text), signed=True)


class _Parser(HTMLParser):
    """An HTML parser that uses a stack instead of a tree, to tolerate deep nesting and unclosed or unmatched tags.

    A subtree's digest covers its tags and text but excludes attributes, which often vary between pages.
    """

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.is_menu: list[bool] = []
        self.subtrees: list[Subtree] = []
        self._stack: list[tuple[str, bool]] = []
        self._open_blocks: list[tuple[Subtree, xxh3_64]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._silenced = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attr_map = {name: value or "" for name, value in attrs}
        boilerplate = tag in _BOILERPLATE_TAGS or (
            tag not in ("html", "body") and _is_boilerplate(tag, attr_map)
        )
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
            self._end_block()
            is_article = (
                tag == "article"
                or attr_map.get("role") == "article"
                or attr_map.get("itemprop") == "articleBody"
            )
            is_main = tag == "main" or attr_map.get("role") == "main"
            self._open_blocks.append(
                (
                    Subtree(tag, len(self.blocks), boilerplate, is_article, is_main),
                    xxh3_64(tag),
                )
            )
        skip_text = tag in _NON_CONTENT_TAGS or (
            boilerplate and tag not in _BLOCK_TAGS and not self._open_tags["pre"]
        )
        self._stack.append((tag, skip_text))
        self._open_tags[tag] += 1
        self._silenced += skip_text

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._silenced:
            self._pieces.append(data)
            if self._open_tags["a"] and not self._open_tags["h1"]:
                self._link_chars += sum(map(str.isalnum, data))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unrecognised forms."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._stack:
            self._pop()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while self._open_blocks and not self._silenced:
            innermost = self._open_blocks[-1][0].tag
            if innermost != "p" and innermost not in tags_to_close:
                break
            self.handle_endtag(innermost)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(text)
            link_chars = self._link_chars
            self.is_menu.append(
                link_chars > 0
                and link_chars >= _MENU_LINK_DENSITY * sum(map(str.isalnum, text))
            )
            if self._open_blocks:
                self._open_blocks[-1][1].update(f"\n{text}")
        self._pieces, self._link_chars = [], 0

    def _pop(self) -> str:
        tag, skip_text = self._stack.pop()
        self._open_tags[tag] -= 1
        self._silenced -= skip_text
        if tag in _BLOCK_TAGS:
            self._end_block()
            subtree, hasher = self._open_blocks.pop()
            subtree.end, subtree.digest = len(self.blocks), int.from_bytes(
                hasher.digest(), signed=True
            )
            if subtree.end > subtree.first:
                subtree.has_title |= tag == "h1"
                subtree.has_main |= subtree.is_main
                self.subtrees.append(subtree)
                if self._open_blocks:
                    parent, parent_hasher = self._open_blocks[-1]
                    parent_hasher.update(hasher.digest())
                    parent.is_leaf = False
                    parent.has_title |= subtree.has_title
                    parent.has_main |= subtree.has_main
        return tag


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element's attributes mark it as hidden or as boilerplate.

    A class or id must match as a whole. Both are ignored on headings, whose ids are usually derived from their text.
    """
    if not attributes:
        return False
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    names = (
        []
        if tag in _HEADINGS
        else f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    )
    word_sets = (
        set(map(str.lower, _NAME_WORDS.findall(name))) - _LAYOUT_WORDS for name in names
    )
    return attributes.get("role") in _BOILERPLATE_ROLES or any(
        words and words <= _BOILERPLATE_WORDS for words in word_sets
    )
