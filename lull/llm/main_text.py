"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop-word density.
Blocks that are too short or ambiguous stay undecided, and the second pass labels them from their
nearest decided neighbours. Markup is also used: blocks marked up as boilerplate are never content,
and the boundaries of a declared article count as content for the undecided blocks inside it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lull.llm.arrays import iter_chunks
from lull.llm.html_blocks import UNDECLARED, Block, blocks_of

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by can for from had has have he her his i if in is it its not
    of on or she so that the their there they this to was we were which will with would you
    als am auch auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit
    nach nicht noch sich sie sind um und von war wie wird zu zum
    au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ou par pas plus
    pour que qui se son sont sur un une vous
    al como con del el ha las lo los más no o para pero por su sus una y""".split()
)
_PUNCTUATION = '.,;:!?()"'


class BlockLabel(Enum):
    """The classification of a block. ``LIKELY`` and ``SHORT`` are undecided."""

    CONTENT = auto()
    BOILERPLATE = auto()
    LIKELY = auto()
    SHORT = auto()


# A block and its label. A None block represents the page or article boundary.
LabelledBlock = tuple[Block | None, BlockLabel]


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters and densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block, in_article: bool) -> BlockLabel:
        """Classify a block without considering its neighbours.

        In an article or paragraph, a block without stop words may be a table, code or another
        language rather than a list of keywords, so it is deferred to the second pass.
        """
        link_limit = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.furniture or block.link_density > link_limit and block.tag != "h1":
            return BlockLabel.BOILERPLATE
        if len(block.text) < self.short_length:
            return BlockLabel.SHORT
        density = self._stop_density(block.text)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return BlockLabel.CONTENT
        if in_article or density >= self.low_stop_density:
            return BlockLabel.LIKELY
        return BlockLabel.SHORT if block.tag in ("p", "pre") else BlockLabel.BOILERPLATE

    def _stop_density(self, text: str) -> float:
        text = text.lower()
        for char in _PUNCTUATION:
            text = text.replace(char, " ")
        words = text.split()
        return sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id, url, text, n_blocks, n_kept_blocks`` for each row of ``pages``.

    ``text`` contains all content blocks of ``html`` in page order, joined by a single space. It is
    empty if there are none or the page is null. Rows are processed independently without a shuffle,
    so duplicate rows and null ids or URLs pass through. Other columns are ignored.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            html_texts = (
                html.decode(errors="replace") for html in chunk["html"].to_pylist()
            )
            page_blocks = list(map(blocks_of, html_texts))
            content_blocks = [
                select_content_blocks(blocks, rules) for blocks in page_blocks
            ]
            yield pa.record_batch(
                {
                    "page_id": chunk["page_id"],
                    "url": chunk["url"],
                    "text": [
                        " ".join(block.text for block in blocks)
                        for blocks in content_blocks
                    ],
                    "n_blocks": [len(blocks) for blocks in page_blocks],
                    "n_kept_blocks": [len(blocks) for blocks in content_blocks],
                }
            )

    html = coalesce(col("html").cast("binary"), lit(b"")).alias("html")
    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), html
    )
    schema = "page_id long, url string, text string, n_blocks long, n_kept_blocks long"
    return input_df.mapInArrow(extract_partition, schema)


def select_content_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Block]:
    """Run both classification passes on one page and return its content blocks."""
    level = max(
        (block.declared for block in blocks if not block.furniture), default=UNDECLARED
    )
    in_article = [level != UNDECLARED and block.declared == level for block in blocks]
    labelled = [
        (block, rules.judge(block, flag)) for block, flag in zip(blocks, in_article)
    ]
    article = [
        pair
        for pair, flag in zip(labelled, in_article)
        if flag and not pair[0].furniture
    ]
    # Treat an article with no title or prose as a teaser if the page has prose elsewhere.
    if article and (
        any(
            label is BlockLabel.CONTENT or block.tag == "h1" for block, label in article
        )
        or all(label is not BlockLabel.CONTENT for _, label in labelled)
    ):
        flattened = [(block._replace(container=0), label) for block, label in article]
        return _classify_by_context(flattened, edge=BlockLabel.CONTENT)
    return _classify_by_context(labelled, edge=BlockLabel.BOILERPLATE)


def _classify_by_context(
    labelled: Sequence[LabelledBlock], edge: BlockLabel
) -> list[Block]:
    """Run the second pass and return the content blocks. ``edge`` labels missing neighbours.

    An undecided block is content if it has content on both sides, or on one side within its own
    container, or if it is a heading above content. ``LIKELY`` blocks are resolved first, and all
    become content if the page has no other content.
    """
    has_content = any(label is BlockLabel.CONTENT for _, label in labelled)
    for undecided in (BlockLabel.LIKELY, BlockLabel.SHORT):
        preceding = _iter_previous_decided(labelled, edge)
        following = reversed(list(_iter_previous_decided(reversed(labelled), edge)))
        resolved = []
        for (block, label), *neighbours in zip(labelled, preceding, following):
            if label is undecided:
                keep = (
                    _is_content_in_context(block, *neighbours)
                    or label is BlockLabel.LIKELY
                    and not has_content
                )
                label = BlockLabel.CONTENT if keep else BlockLabel.BOILERPLATE
            resolved.append((block, label))
        labelled = resolved
    return [block for block, label in labelled if label is BlockLabel.CONTENT]


def _is_content_in_context(
    block: Block, before: LabelledBlock, after: LabelledBlock
) -> bool:
    content = [other for other, label in (before, after) if label is BlockLabel.CONTENT]
    is_content_heading = (
        block.tag in ("h1", "h2", "h3") and after[1] is BlockLabel.CONTENT
    )
    shares_container = any(
        other is None or other.container == block.container for other in content
    )
    return len(content) == 2 or shares_container or is_content_heading


def _iter_previous_decided(
    labelled: Iterable[LabelledBlock], edge: BlockLabel
) -> Iterator[LabelledBlock]:
    """For each block, yield the nearest preceding decided block and its label."""
    previous: LabelledBlock = (None, edge)
    for block, label in labelled:
        yield previous
        if label in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE):
            previous = (block, label)
