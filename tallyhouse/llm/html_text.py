"""Main-text extraction from web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block by link density, length and stop word density. Short blocks,
and those that are neither clearly prose nor a word list, stay unlabelled. In the second pass, these
inherit the label of their nearest labelled neighbours.

The first pass also uses the markup labels from :mod:`tallyhouse.llm.html_hints`. The boundaries of
a marked-up article count as content; without one, the page boundaries count as boilerplate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import map_text_column
from tallyhouse.llm.html_blocks import Block, extract_blocks
from tallyhouse.llm.html_hints import CharCounts, MarkupLabel, classify_blocks_by_markup

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their they this to was we were which will with you
    auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie sind
    und von wird zu
    au avec ce dans de du elle en est et il la le les ne par pas plus pour que qui sont sur un une
    al como con del el las lo los más no para pero por se su una y
    """.split())

# True for content, False for boilerplate, None for a block that is not labelled yet.
Label = bool | None


@dataclass(frozen=True)
class BlockRules:
    """Block thresholds. Lengths are in characters; densities are fractions of letters or words."""

    max_link_density: float = 0.5
    max_article_link_density: float = 0.8
    short_length: int = 70
    long_length: int = 200
    min_stop_density: float = 0.15
    word_list_stop_density: float = 0.02
    stop_words: frozenset[str] = STOP_WORDS

    def stop_density(self, block: Block) -> float:
        words = block.text.lower().split()
        return sum(map(self.stop_words.__contains__, words)) / len(words)

    def is_prose(self, block: Block) -> bool:
        """Return whether a block looks like prose, regardless of its position on the page."""
        if (
            len(block.text) < self.short_length
            or block.link_density > self.max_link_density
        ):
            return False
        return self.stop_density(block) >= self.min_stop_density


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's content blocks, joined with spaces."""
    blocks, hinted_elements = extract_blocks(page)
    prose_flags = list(map(rules.is_prose, blocks))
    markup_labels = classify_blocks_by_markup(
        _get_char_counts(blocks, prose_flags), hinted_elements
    )
    labels = first_pass(blocks, prose_flags, markup_labels, rules)
    return " ".join(block.text for block in second_pass(blocks, labels, markup_labels))


def first_pass(
    blocks: Sequence[Block],
    prose_flags: Sequence[bool],
    markup_labels: Sequence[MarkupLabel],
    rules: BlockRules,
) -> list[Label]:
    """Label each block by its own features, with looser length and link limits inside an article.

    A long block without stop words is treated as a keyword list, unless it shares a container with
    prose (as code and tables do) or the page has no prose in a language with known stop words.
    """
    candidates = zip(blocks, prose_flags, markup_labels)
    prose_containers = {
        block.container
        for block, is_prose, markup_label in candidates
        if is_prose and markup_label
    }

    def classify_block(
        block: Block, is_prose: bool, markup_label: MarkupLabel
    ) -> Label:
        if markup_label is MarkupLabel.IN_ARTICLE:
            return (
                False
                if block.link_density > rules.max_article_link_density
                else is_prose or None
            )
        if (
            markup_label is MarkupLabel.OUTSIDE
            or block.link_density > rules.max_link_density
        ):
            return False
        if len(block.text) < rules.long_length:
            return None
        if is_prose:
            return None if markup_label is MarkupLabel.DOUBTFUL else True
        is_isolated = bool(prose_containers) and block.container not in prose_containers
        is_word_list = rules.stop_density(block) < rules.word_list_stop_density
        return False if is_isolated and is_word_list else None

    return list(map(classify_block, blocks, prose_flags, markup_labels))


def second_pass(
    blocks: Sequence[Block],
    labels: Sequence[Label],
    markup_labels: Sequence[MarkupLabel],
) -> list[Block]:
    """Return content blocks, plus unlabelled blocks whose nearest labelled neighbours are content.

    If its neighbours disagree, a block is kept when it is in a marked-up article or shares a
    container with content. Blocks excluded by the markup do not count as neighbours, so an ad in
    the middle of an article does not end it.
    """
    labelled_blocks = [
        pair
        for pair, markup_label in zip(zip(blocks, labels), markup_labels)
        if markup_label
    ]
    if not any(labels):
        labelled_blocks = _label_largest_container_as_content(labelled_blocks)
    has_article = MarkupLabel.IN_ARTICLE in markup_labels
    prev_labels = _forward_fill_labels(labelled_blocks, has_article)
    next_labels = reversed(
        list(_forward_fill_labels(reversed(labelled_blocks), has_article))
    )
    content_containers = {block.container for block, label in labelled_blocks if label}

    def inherits_content_label(block: Block, neighbour_labels: list[bool]) -> bool:
        return (any if has_article or block.container in content_containers else all)(
            neighbour_labels
        )

    return [
        block
        for (block, label), *neighbour_labels in zip(
            labelled_blocks, prev_labels, next_labels
        )
        if label or (label is None and inherits_content_label(block, neighbour_labels))
    ]


def _get_char_counts(
    blocks: Sequence[Block], prose_flags: Sequence[bool]
) -> list[CharCounts]:
    """Return non-link character counts per block. The first ``<h1>`` block is the page title."""
    title = next((block for block in blocks if block.is_top_heading), None)

    def count_chars(block: Block, is_prose: bool) -> CharCounts:
        num_chars = max(round(len(block.text) * (1 - block.link_density)), 1)
        flags = True, is_prose, block.in_main, block.in_article, block is title
        return CharCounts(*(num_chars * flag for flag in flags))

    return list(map(count_chars, blocks, prose_flags))


def _label_largest_container_as_content(
    labelled_blocks: list[tuple[Block, Label]],
) -> list[tuple[Block, Label]]:
    """Fall back to the container with the most unlabelled text when a page has no clear prose."""
    container_lengths: Counter[int] = Counter()
    for block, label in labelled_blocks:
        if label is None:
            container_lengths[block.container] += len(block.text)
    largest_container = max(container_lengths, key=container_lengths.get, default=None)
    return [
        (
            block,
            True if label is None and block.container == largest_container else label,
        )
        for block, label in labelled_blocks
    ]


def _forward_fill_labels(
    labelled_blocks: Iterable[tuple[Block, Label]], initial_label: bool
) -> Iterator[bool]:
    """Yield the last non-None label at or before each block, starting from ``initial_label``."""
    last_label = initial_label
    for _, label in labelled_blocks:
        last_label = last_label if label is None else label
        yield last_label


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, without a shuffle.

    Null pages, empty pages and pages without content give an empty string. Long pages are parsed in
    full, in linear time. Duplicate rows are preserved, and empty input gives empty output. Other
    columns pass through regardless of name, except an existing ``text`` column, which is replaced.
    """

    def extract_batch(pages: pa.Array) -> dict:
        return {
            "text": [extract_page_text(page or "", rules) for page in pages.to_pylist()]
        }

    # Temporarily alias the passthrough columns, since their names may contain dots or quotes.
    passthrough_names = pages_df.drop("text", "html").columns
    aliased_cols = [
        col(corpus.quote_identifier(name)).alias(f"c{n}")
        for n, name in enumerate(passthrough_names)
    ]
    html_df = pages_df.select(*aliased_cols, col("html").cast("string").alias("html"))
    return map_text_column(html_df, extract_batch, "text string", column="html").toDF(
        *passthrough_names, "text"
    )
