"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, stop word density and link density.
The second classifies blocks that were too short to decide using their nearest classified
neighbours (Pomikálek, 2011). The rules also account for markup that identifies the article or
boilerplate, and for a single element containing all the good blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from itertools import compress, count, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from lakeops.llm.documents import text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all also an and are as at be been but by can for from had has have he her his i if in
    into is it its more not of on or our she so than that the their there they this to was we were
    what when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im
    ist mit nach nicht noch oder sich sie sind um und von vor war wie wir wird zu
    à au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ou par pas plus
    pour que qui sa se son sont sur un une vous
    al como con del el entre este fue ha las lo los más muy no o para pero por sin sobre su sus una
    y ya
    """.split())

_BLOCK_TAGS = frozenset("""
    address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul
    """.split())
_BOX_TAGS = frozenset("div section td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_NON_CONTENT_TAGS = frozenset("""
    audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video
    """.split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

# Words in a class or id that indicate boilerplate, and full names that indicate the article.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer discussion foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story)[-_]*(body|content|text)|article"
)
_STATE_NAME = re.compile(r"(category|has|is|no|tag|with)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PUNCTUATION = ".,;:!?\"'()«»“”„¿¡"

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"


class BlockRules(NamedTuple):
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_share: float = 0.1
    high_stop_share: float = 0.2
    max_link_share: float = 0.33
    max_link_share_in_article: float = 0.8
    stop_words: Collection[str] = STOP_WORDS


class BlockContext(NamedTuple):
    """Context from the enclosing elements. Articles, forms and containers (``box``) get ids."""

    furniture: bool = False
    main: bool = False
    article: int = 0
    heading: str = ""
    link: bool = False
    form: int = 0
    box: int = 0


class Block(NamedTuple):
    text: str
    link_share: float
    place: BlockContext


def extract_main_text(
    pages: DataFrame,
    *,
    html_col: str = "html",
    text_col: str = "text",
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Add or replace ``text_col`` with the :func:`main_text` of each row's full page.

    Returns one row per input row, regardless of the other columns, without a shuffle. A page that
    is null, empty or entirely boilerplate yields an empty string.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py(), rules) for page in html), pa.string())

    return pages.withColumn(text_col, extract(text_or_empty(html_col)))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return good blocks in page order, one per line, entities decoded and whitespace collapsed."""
    blocks = _drop_form_blocks(_BlockParser().read(html))
    if not any(block.place.article or block.place.main for block in blocks):
        for i in _infer_article_range(blocks, rules):
            blocks[i] = blocks[i]._replace(place=blocks[i].place._replace(article=1))
    labels = [_classify_block(block, rules) for block in blocks]
    titled_articles = {
        block.place.article for block in blocks if block.place.heading == "h1"
    } - {0}
    for is_marked in (
        lambda ctx: ctx.article in titled_articles,
        attrgetter("article"),
        attrgetter("main"),
    ):
        mask = [bool(is_marked(block.place)) for block in blocks]
        if not titled_articles and any(mask) and (first := mask.index(True)):
            mask[first - 1] = blocks[first - 1].place.heading == "h1"
        inside = _select_good_blocks(
            list(compress(blocks, mask)), list(compress(labels, mask)), GOOD
        )
        outside = [
            b.text
            for b, m, label in zip(blocks, mask, labels)
            if label == GOOD and not m
        ]
        # Some pages mark only their teasers as articles, which makes the markup unreliable.
        if inside and (
            titled_articles or 4 * sum(map(len, inside)) >= sum(map(len, outside))
        ):
            return "\n".join(inside)
    if GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    return "\n".join(_select_good_blocks(blocks, labels, edge=BAD))


def _infer_article_range(blocks: list[Block], rules: BlockRules) -> range:
    """Return the block range of the container holding most of the prose and all good blocks.

    The range starts at the title, if there is one. Containers with a single block (a paragraph)
    or with their own menu (a page wrapper) do not qualify.
    """
    labels = [_classify_block(block, rules) for block in blocks]
    prose_lengths: Counter[int] = Counter()
    for block in compress(blocks, (label in (GOOD, NEAR_GOOD) for label in labels)):
        prose_lengths[block.place.box] += len(block.text)
    box_id = max(prose_lengths, key=prose_lengths.get, default=0)
    indices = [i for i, block in enumerate(blocks) if block.place.box == box_id]
    has_menu = any(
        blocks[i].link_share > rules.max_link_share_in_article for i in indices
    )
    if (
        not box_id
        or len(indices) < 2
        or has_menu
        or 2 * prose_lengths[box_id] <= prose_lengths.total()
    ):
        return range(0)
    preceding = takewhile(lambda i: labels[i] != BAD, range(indices[0], -1, -1))
    start = next((i for i in preceding if blocks[i].place.heading == "h1"), indices[0])
    end = indices[-1] + 1
    return range(0) if GOOD in labels[:start] + labels[end:] else range(start, end)


def _classify_block(block: Block, rules: BlockRules) -> str:
    """Return the first-pass label. In a marked article, low stop word density is inconclusive."""
    in_article = block.place.article or block.place.main
    if block.link_share > (
        rules.max_link_share_in_article if in_article else rules.max_link_share
    ):
        return BAD
    if len(block.text) < rules.short_length or block.link_share > rules.max_link_share:
        return SHORT
    words = block.text.lower().split(" ")
    stop_share = sum(
        [word.strip(_PUNCTUATION) in rules.stop_words for word in words]
    ) / len(words)
    if stop_share >= rules.high_stop_share and len(block.text) >= rules.long_length:
        return GOOD
    if stop_share >= rules.low_stop_share:
        return NEAR_GOOD
    return SHORT if in_article or len(block.text) < rules.long_length else BAD


def _select_good_blocks(blocks: list[Block], labels: list[str], edge: str) -> list[str]:
    """Run the context-sensitive second pass and return the text of the accepted blocks.

    ``edge`` is the label assumed at the boundaries: good for a marked article, bad for a page.
    A heading depends on the block after it. A near-good block needs one good neighbour. A short
    block needs two, or one plus a near-good block between it and the bad neighbour; in a marked
    article, one is enough.
    """
    before, after = _find_nearest_labels(labels, (GOOD, BAD), edge)
    non_short_before, non_short_after = _find_nearest_labels(
        labels, (GOOD, NEAR_GOOD, BAD), edge
    )
    texts = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        has_good_context = GOOD in (before[i], after[i])
        if label == SHORT and edge == BAD:
            no_bad_neighbour = non_short_after[i] != BAD and (
                block.place.heading or non_short_before[i] != BAD
            )
            has_good_context = has_good_context and no_bad_neighbour
        if label == GOOD or (label != BAD and has_good_context):
            texts.append(block.text)
    return texts


def _find_nearest_labels(
    labels: list[str], targets: tuple[str, ...], edge: str
) -> tuple[list[str], list[str]]:
    """Return each block's nearest preceding and following labels that are in ``targets``."""

    def forward_fill(labels):
        last = edge
        for label in labels:
            yield last
            last = label if label in targets else last

    return list(forward_fill(labels)), list(forward_fill(labels[::-1]))[::-1]


def _drop_form_blocks(blocks: list[Block]) -> list[Block]:
    """Drop blocks inside forms, unless a single form wraps the whole page."""
    contexts = {block.place for block in blocks}
    has_content = any(ctx.main or ctx.article or ctx.heading for ctx in contexts)
    form_wraps_page = has_content and len({ctx.form for ctx in contexts}) == 1
    return [block for block in blocks if form_wraps_page or not block.place.form]


class _BlockParser(HTMLParser):
    """HTML parser that splits a page into text blocks and tolerates unclosed elements."""

    def read(self, html: str) -> list[Block]:
        self._blocks: list[Block] = []
        self._open: list[tuple[str, BlockContext]] = [("", BlockContext())]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[tuple[str, BlockContext]] = []
        self._numbers = count(1)
        self.feed(html)
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1][0] == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                (tag, self._place_in(tag, {k: v or "" for k, v in attrs}))
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        ctx = self._open[-1][1]
        if not ctx.furniture:
            self._pieces.append((data, ctx))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class raises on some inputs."""
        return self.parse_bogus_comment(start)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            link_text = " ".join(
                " ".join(data for data, ctx in fragments if ctx.link).split()
            )
            self._blocks.append(
                Block(text, len(link_text) / len(text), fragments[0][1])
            )

    def _place_in(self, tag: str, attrs: dict[str, str]) -> BlockContext:
        parent = self._open[-1][1]
        is_boilerplate = tag in _NON_CONTENT_TAGS or tag in _BOILERPLATE_TAGS
        # Treat a nested article as a comment on the enclosing article.
        is_boilerplate |= tag == "article" and self._n_open[tag] > 0
        is_main = tag == "main"
        is_article = tag == "article"
        is_header = tag == "header"
        if attrs and tag not in ("html", "body"):
            names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
            names = [name for name in names if not _STATE_NAME.match(name)]
            words = {
                word.lower() for name in names for word in _NAME_WORD.findall(name)
            }
            is_boilerplate |= "hidden" in attrs or attrs.get("aria-hidden") == "true"
            is_boilerplate |= bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
            is_boilerplate |= attrs.get("role") in _BOILERPLATE_ROLES
            is_boilerplate |= tag not in _HEADINGS and bool(words & _BOILERPLATE_WORDS)
            is_main |= attrs.get("role") == "main"
            is_article |= attrs.get("role") == "article"
            is_article |= any(_ARTICLE_NAME.fullmatch(name.lower()) for name in names)
            is_header |= "header" in words and not words & {
                "article",
                "entry",
                "post",
                "story",
            }
        # A wrapper around the main content is layout, even if it is named after the sidebar.
        is_boilerplate |= parent.furniture and not is_main
        is_boilerplate |= is_header and not (parent.article or parent.main)
        return BlockContext(
            furniture=is_boilerplate,
            main=parent.main or is_main,
            article=parent.article or (next(self._numbers) if is_article else 0),
            heading=tag if tag in _HEADINGS else parent.heading,
            link=parent.link or (tag == "a" and "href" in attrs),
            form=next(self._numbers) if tag == "form" else parent.form,
            box=next(self._numbers) if tag in _BOX_TAGS else parent.box,
        )
