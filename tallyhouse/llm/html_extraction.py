"""Extract the main text of web pages by two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
The second pass resolves undecided blocks from the labels of their nearest decided neighbours.

``html_layout`` selects the candidate blocks before either pass runs.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.html_blocks import HEADINGS, Block, Page, split_into_blocks
from tallyhouse.llm.html_layout import CandidateBlocks, Layout
from tallyhouse.llm.stop_words import STOP_WORDS
from tallyhouse.llm.texts import iter_decoded_texts

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
AMBIGUOUS = "ambiguous"
WORD_STRIP_CHARS = ".,;:!?\"'()«»„“”¿¡"


class BlockRules(NamedTuple):
    """Thresholds for block classification.

    Lengths are in characters. Densities are fractions of a block's characters or words.
    """

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.5
    low_stop_density: float = 0.05
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages_df: DataFrame, html_col: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add ``text`` (each page's retained blocks, joined by spaces) and ``n_chars`` columns.

    Rows are processed independently without a shuffle, so duplicates are preserved and other
    columns may have any type. Existing ``text`` and ``n_chars`` columns are overwritten. Null or
    empty HTML, or a page without an article, yields an empty string. Pages are parsed in full, at
    any nesting depth, in linear time. If two article candidates tie, the first is chosen. Empty
    input returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, rules) for html in iter_decoded_texts(html_batch)],
            pa.string(),
        )

    extracted_df = pages_df.withColumn("text", extract(F.col(html_col).cast("string")))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    page = split_into_blocks(html.removeprefix("\N{BYTE ORDER MARK}"))
    candidates = Layout(page, rules.max_link_density).candidates()
    labels = {
        block.at: classify_block(block, rules, candidates.in_article)
        for block in candidates.blocks
    }
    # Text features alone cannot accept a block that the layout flags as possible boilerplate.
    for idx in (candidates.doubtful | candidates.suspect).intersection(labels):
        labels[idx] = BAD if labels[idx] == BAD else AMBIGUOUS
    blocks = _drop_outer_suspect_blocks(candidates, labels)
    all_ambiguous = not {GOOD, BAD, NEARLY_GOOD} & {
        labels[block.at] for block in blocks
    }
    boundary_label = GOOD if candidates.in_article or all_ambiguous else BAD
    resolved = resolve_labels_from_neighbours(
        _recompute_closeness(blocks, page),
        [labels[b.at] for b in blocks],
        boundary_label,
    )
    return " ".join(
        block.text for block, label in zip(blocks, resolved) if label == GOOD
    )


def classify_block(block: Block, rules: BlockRules, in_article: bool) -> str:
    """Classify a block independently of its neighbours (first pass).

    Inside an article, a block is not rejected for lacking stop words, as tables and code do, or
    for being a sentence that cites its sources with long links.
    """
    if block.element.tag == "h1" and in_article:
        return GOOD
    if block.link_density > rules.max_link_density:
        return AMBIGUOUS if in_article and block.ends_sentence else BAD
    if "©" in block.text and not in_article:
        return BAD
    if len(block.text) < rules.short_length:
        return AMBIGUOUS
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(WORD_STRIP_CHARS) in rules.stop_words for word in words
    ) / len(words)
    is_long = len(block.text) >= rules.long_length
    if stop_density >= rules.high_stop_density:
        return GOOD if is_long or in_article else NEARLY_GOOD
    return (
        BAD
        if is_long and stop_density < rules.low_stop_density and not in_article
        else AMBIGUOUS
    )


def resolve_labels_from_neighbours(
    blocks: list[Block], labels: list[str], boundary_label: str
) -> list[str]:
    """Resolve every label to ``GOOD`` or ``BAD`` using the neighbouring blocks (second pass).

    If the two neighbours disagree, use the label of the one closer in the DOM. On a tie, keep the
    block if it is in an article, is ``NEARLY_GOOD``, or is a paragraph with the same parent as its
    good neighbour. A heading takes the label of the block that follows it.
    """
    if GOOD not in labels:
        labels = [GOOD if label == NEARLY_GOOD else label for label in labels]
    indices = range(len(blocks))
    preceding = _find_nearest_labelled_neighbours(blocks, labels, indices)
    following = _find_nearest_labelled_neighbours(blocks, labels, indices[::-1])
    resolved = [*labels, BAD if GOOD in labels else boundary_label]
    for idx in reversed(indices):
        if labels[idx] in (GOOD, BAD):
            continue
        element = blocks[idx].element
        if element.tag in HEADINGS:
            resolved[idx] = resolved[idx + 1]
            continue
        neighbours_by_label = {
            n.label or boundary_label: n for n in (preceding[idx], following[idx])
        }
        if len(neighbours_by_label) == 1:
            (resolved[idx],) = neighbours_by_label
            continue
        good = neighbours_by_label[GOOD]
        bad = neighbours_by_label[BAD]
        if good.block and bad.block and good.closeness != bad.closeness:
            should_keep = good.closeness > bad.closeness
        else:
            is_likely_content = labels[idx] == NEARLY_GOOD or boundary_label == GOOD
            should_keep = is_likely_content or (element.tag, element.parent) == (
                "p",
                good.block.element.parent,
            )
        resolved[idx] = GOOD if should_keep else BAD
    return resolved[:-1]


class _Neighbour(NamedTuple):
    """The nearest decided block. ``block`` is None at the article or page boundary."""

    block: Block | None = None
    label: str | None = None
    closeness: float = math.inf


def _find_nearest_labelled_neighbours(
    blocks: list[Block], labels: list[str], indices: range
) -> dict[int, _Neighbour]:
    """Map each index to the last ``GOOD`` or ``BAD`` block seen before it in iteration order.

    The closeness of two blocks is the minimum closeness of the adjacent pairs between them.
    """
    nearest, neighbour, prev_idx = {}, _Neighbour(), 0
    for idx in indices:
        closeness = min(neighbour.closeness, blocks[max(idx, prev_idx)].closeness)
        nearest[idx], prev_idx = neighbour._replace(closeness=closeness), idx
        neighbour = (
            _Neighbour(blocks[idx], labels[idx])
            if labels[idx] in (GOOD, BAD)
            else nearest[idx]
        )
    return nearest


def _drop_outer_suspect_blocks(
    candidates: CandidateBlocks, labels: dict[int, str]
) -> list[Block]:
    """Drop suspect blocks unless they lie between the first and last good blocks."""
    good_indices = [idx for idx, label in labels.items() if label == GOOD] or [0]
    return [
        b
        for b in candidates.blocks
        if b.at not in candidates.suspect or good_indices[0] < b.at < good_indices[-1]
    ]


def _recompute_closeness(blocks: list[Block], page: Page) -> list[Block]:
    """Recompute each block's closeness to its predecessor in ``blocks`` rather than in the page."""
    return blocks[:1] + [
        block._replace(
            closeness=min(b.closeness for b in page.blocks[prev.at + 1 : block.at + 1])
        )
        for prev, block in pairwise(blocks)
    ]
