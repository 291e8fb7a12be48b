"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The passes follow Pomikálek, "Removing boilerplate and duplicate content from web corpora", 2011.
The first classifies the clear cases by a block's length, stop-word density and link density. The
second labels each undecided block from its nearest classified neighbours.

Comments and notices are also prose and can only be identified by their markup. The first pass
therefore also uses the page's article and boilerplate markup, falling back to the element that
contains the title.
"""

import math
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import limit_arrow_batch_size
from wardlake.llm.html_blocks import Block, Element, parse_blocks
from wardlake.llm.stop_words import STOP_WORDS

_PUNCTUATION = ".,;:!?()\"'«»“”„"
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])


class BlockLabel(Enum):
    """The first-pass classification of a block."""

    GOOD = "main text"
    BAD = "boilerplate by its text or place"
    MARKED = "boilerplate by its markup"
    NEAR_GOOD = "some signs of prose"
    SHORT = "too little to tell"


_BOILERPLATE = (BlockLabel.BAD, BlockLabel.MARKED)
_PROSE = (BlockLabel.GOOD, BlockLabel.NEAR_GOOD)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    many_links: float = 0.2
    mostly_links: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> BlockLabel:
        """Classify a block by its own text, ignoring context."""
        if block.link_density > self.mostly_links:
            return BlockLabel.BAD
        if len(block.text) < self.short_length:
            return BlockLabel.SHORT
        words = block.text.lower().split()
        density = sum(
            word.strip(_PUNCTUATION) in self.stop_words for word in words
        ) / len(words)
        has_many_links = block.link_density > self.many_links
        is_long = len(block.text) > self.long_length
        if density < self.few_stop_words:
            return BlockLabel.BAD if has_many_links else BlockLabel.SHORT
        is_prose = is_long and density >= self.many_stop_words and not has_many_links
        return BlockLabel.GOOD if is_prose else BlockLabel.NEAR_GOOD


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add a `text` column by applying `html_to_main_text` to `html`. Requires no shuffle.

    Pages that are null, empty or have no main text yield an empty string. Pages are never truncated
    and are processed in linear time regardless of nesting. Duplicate rows are preserved, an empty
    input stays empty, and all columns pass through except an existing `text`, which is overwritten.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html.as_py() or "", rules) for html in htmls],
            pa.string(),
        )

    limit_arrow_batch_size(pages_df.sparkSession)
    return pages_df.withColumn("text", extract_text(F.col("html").cast("string")))


def html_to_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return a page's main text blocks in document order, joined by single spaces."""
    blocks, elements = parse_blocks(html.removeprefix("\ufeff"))
    blocks, labels, in_article = _drop_inline_boilerplate(
        blocks, *_classify_blocks(blocks, elements, rules)
    )
    labels = _reclassify_by_context(blocks, labels, in_article)
    return " ".join(
        block.text for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    )


def _classify_blocks(
    blocks: list[Block], elements: list[Element], rules: BlockRules
) -> tuple[list[BlockLabel], list[bool]]:
    """Return each block's label and whether it is inside an element marked as the article."""
    text_labels = [rules.label(block) for block in blocks]
    boilerplate = _find_boilerplate_elements(blocks, text_labels, elements)
    in_boilerplate = _coverage_mask(len(blocks), boilerplate)
    labels = [
        BlockLabel.MARKED if is_marked else label
        for label, is_marked in zip(text_labels, in_boilerplate)
    ]
    in_article = _coverage_mask(
        len(blocks), _find_article_elements(blocks, labels, elements)
    )
    if any(in_article):
        labels = [
            label if inside or block.tag == "h1" else BlockLabel.BAD
            for block, label, inside in zip(blocks, labels, in_article)
        ]
    elif containers := _find_content_containers(blocks, labels, elements):
        in_container = _coverage_mask(len(blocks), containers)
        labels = [
            label if inside else BlockLabel.BAD
            for label, inside in zip(labels, in_container)
        ]

    # Label titles as good, even inside the article's own header. If a page has only short blocks,
    # use the longest as the seed, provided it is a paragraph or the page has no boilerplate.
    is_excluded = _coverage_mask(
        len(blocks), [element for element in boilerplate if not element.is_header]
    )
    candidate_indices = [
        i for i, label in enumerate(labels) if label not in _BOILERPLATE
    ]
    article_indices = [
        i for i in range(len(blocks)) if in_article[i] and not is_excluded[i]
    ]
    seeds = [i for i in (*candidate_indices, *article_indices) if blocks[i].tag == "h1"]
    if candidate_indices and not seeds and BlockLabel.GOOD not in labels:
        longest = max(candidate_indices, key=lambda i: len(blocks[i].text))
        is_paragraph = (
            blocks[longest].tag == "p" or labels[longest] is BlockLabel.NEAR_GOOD
        )
        seeds = (
            [longest] if is_paragraph or len(candidate_indices) == len(blocks) else []
        )
    for i in seeds:
        labels[i] = BlockLabel.GOOD
    return labels, in_article


def _drop_inline_boilerplate(
    blocks: list[Block], labels: list[BlockLabel], in_article: list[bool]
) -> tuple[list[Block], list[BlockLabel], list[bool]]:
    """Drop blocks marked up as boilerplate, such as ads, that appear between good blocks."""
    good_indices = [i for i, label in enumerate(labels) if label is BlockLabel.GOOD]
    retained_indices = []
    retained_blocks = []
    shared_depth = math.inf
    for i, block in enumerate(blocks):
        shared_depth = min(shared_depth, block.shared_depth)
        if not (
            labels[i] is BlockLabel.MARKED
            and good_indices
            and good_indices[0] < i < good_indices[-1]
        ):
            retained_indices.append(i)
            retained_blocks.append(block._replace(shared_depth=shared_depth))
            shared_depth = math.inf
    return (
        retained_blocks,
        [labels[i] for i in retained_indices],
        [in_article[i] for i in retained_indices],
    )


def _find_boilerplate_elements(
    blocks: list[Block], labels: list[BlockLabel], elements: list[Element]
) -> list[Element]:
    """Return the elements marked as boilerplate, excluding those that wrap the whole page.

    Such a wrapper, often a form, contains the title and most of the prose.
    """
    title_sums = _prefix_sums(block.tag == "h1" for block in blocks)
    prose_sums = _prose_prefix_sums(blocks, labels)
    return [
        element
        for element in elements
        if element.surrounds
        and not (
            element.tag not in ("aside", "footer", "header", "nav")
            and _sum_within_element(title_sums, element)
            and 2 * _sum_within_element(prose_sums, element) >= prose_sums[-1]
        )
    ]


def _find_article_elements(
    blocks: list[Block], labels: list[BlockLabel], elements: list[Element]
) -> list[Element]:
    """Return the article elements, excluding teasers that use the same markup.

    Prefer elements with a title and body text, then those with at least a third of the prose, then
    those with any good block. `main` is less specific and is used only as a fallback.
    """
    title_sums = _prefix_sums(block.tag == "h1" for block in blocks)
    body_sums = _prefix_sums(
        b.tag != "h1" and x not in _BOILERPLATE for b, x in zip(blocks, labels)
    )
    good_sums = _prefix_sums(x is BlockLabel.GOOD for x in labels)
    prose_sums = _prose_prefix_sums(blocks, labels)
    candidates = [
        element
        for element in elements
        if element.is_article and _sum_within_element(body_sums, element)
    ]
    for tier in ([x for x in candidates if not x.is_main], candidates):
        if articles := (
            [element for element in tier if _sum_within_element(title_sums, element)]
            or [
                element
                for element in tier
                if 3 * _sum_within_element(prose_sums, element) >= prose_sums[-1]
            ]
            or [element for element in tier if _sum_within_element(good_sums, element)]
        ):
            return articles
    return []


def _find_content_containers(
    blocks: list[Block], labels: list[BlockLabel], elements: list[Element]
) -> list[Element]:
    """Return the smallest element with the title and enough prose, plus any matching elements.

    Elements with the same tag and classes may be further sections of the article. Prose in any
    other element is excluded.
    """
    title_sums = _prefix_sums(
        b.tag == "h1" and x not in _BOILERPLATE for b, x in zip(blocks, labels)
    )
    paragraph_sums = _prefix_sums(x in _PROSE for x in labels)
    prose_sums = _prose_prefix_sums(blocks, labels)
    containers = [
        element
        for element in elements
        if _sum_within_element(title_sums, element)
        and _sum_within_element(prose_sums, element)
        * (3 if _sum_within_element(paragraph_sums, element) > 1 else 2)
        > prose_sums[-1]
    ]
    innermost = containers[-1] if containers else None
    return [
        x
        for x in elements
        if innermost and (x.tag, x.classes) == (innermost.tag, innermost.classes)
    ]


def _reclassify_by_context(
    blocks: list[Block], labels: list[BlockLabel], in_article: list[bool]
) -> list[BlockLabel]:
    """Reclassify each run of undecided blocks using the labels of its neighbours.

    Page boundaries count as bad blocks. Inside an article, neighbouring boilerplate is ignored.
    """
    new_labels = list(labels)
    undecided_labels = (BlockLabel.SHORT, BlockLabel.NEAR_GOOD)
    for is_undecided, run in groupby(
        range(len(blocks)), lambda i: labels[i] in undecided_labels
    ):
        if not is_undecided:
            continue
        run = list(run)
        neighbours = [i for i in (run[0] - 1, run[-1] + 1) if 0 <= i < len(blocks)]
        good_neighbours = [i for i in neighbours if labels[i] is BlockLabel.GOOD]
        if len(good_neighbours) == 2 or in_article[run[0]]:
            promoted = run
        else:
            promoted = (
                _blocks_nearer_to_good(good_neighbours[0], run, blocks, labels)
                if good_neighbours
                else []
            )
        for i in promoted:
            new_labels[i] = BlockLabel.GOOD
    return new_labels


def _blocks_nearer_to_good(
    good_index: int, run: list[int], blocks: list[Block], labels: list[BlockLabel]
) -> list[int]:
    """Return the indices to promote to good in a run between a good block and a bad one.

    Proximity is the number of common ancestors in the DOM tree. A block equally close to both is
    promoted if it looks like prose or is of the same type as its good neighbour. All blocks between
    a promoted block and the good block are promoted too.
    """
    shared_depths = [block.shared_depth for block in blocks[run[0] : run[-1] + 2]]
    shared_depths += [0] * (len(run) + 1 - len(shared_depths))
    if good_index > run[0]:
        run, shared_depths = run[::-1], shared_depths[::-1]
    good_depths = accumulate(shared_depths[:-1], min)
    bad_depths = list(accumulate(shared_depths[:0:-1], min))[::-1]
    num_promoted = 0
    for count, (i, good_depth, bad_depth) in enumerate(
        zip(run, good_depths, bad_depths), start=1
    ):
        tag = blocks[i].tag
        is_heading = tag in _HEADING_TAGS and i < good_index
        is_similar = tag == "p" or (
            tag == blocks[good_index].tag and labels[i] is BlockLabel.NEAR_GOOD
        )
        in_same_parent = good_depth >= blocks[good_index].depth - 1
        if (good_depth > bad_depth > 0) or (
            in_same_parent and good_depth >= bad_depth and (is_heading or is_similar)
        ):
            num_promoted = count
    return run[:num_promoted]


def _coverage_mask(num_blocks: int, elements: list[Element]) -> list[bool]:
    """Return a mask of the blocks contained in at least one of `elements`."""
    deltas = [0] * (num_blocks + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:num_blocks])]


def _prose_prefix_sums(blocks: list[Block], labels: list[BlockLabel]) -> list[int]:
    return _prefix_sums(
        len(block.text) * (label in _PROSE) for block, label in zip(blocks, labels)
    )


def _prefix_sums(values) -> list[int]:
    return list(accumulate(values, initial=0))


def _sum_within_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]
