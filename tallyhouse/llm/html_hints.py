"""Boilerplate hints from HTML tags and attributes, validated against the text they enclose.

Markup is unreliable. An article may be inside ``content-sidebar-wrap``, a page-wide form or an
unclosed header, and ``<article>`` may contain only a teaser. Each hint is therefore checked against
the distribution of text and prose on the page before it is applied.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

# Landmark and frame tags normally appear outside the article, but some sites wrap it in a frame.
LANDMARK_TAGS = frozenset("nav menu footer aside dialog".split())
FRAME_TAGS = frozenset("form header".split())
# Boilerplate keywords in roles, class names and IDs. The ambiguous ones also occur in titles.
AMBIGUOUS_WORDS = frozenset(
    "navigation menu banner social notice consent alert dialog modal search reply".split()
)
BOILERPLATE_WORDS = AMBIGUOUS_WORDS.union(
    """nav navbar breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar aside
    complementary widget related share sharing cookie cookies gdpr popup ad ads advert adverts
    advertisement advertising sponsor sponsored promo newsletter subscribe signup comment comments
    replies""".split()
)
# Words that only describe the position or part of a boilerplate element.
STRUCTURE_WORDS = frozenset(
    """site page post user reader main primary secondary global top bottom left right inner outer
    box bar area block container wrap wrapper section list item slot unit links posts articles
    stories media icons buttons form body text thread policy legal privacy""".split()
)
CONTENT_WORDS = frozenset("content post entry article story blog".split())
# Names such as has-sidebar and tag-social describe content and do not indicate boilerplate.
MODIFIER_WORDS = frozenset("has with no tag category".split())
# Elements whose ID is usually generated from a heading.
TITLED_TAGS = frozenset("section h1 h2 h3 h4 h5 h6".split())

NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Override the markup when one part of the page has this many times more prose than the other.
HINT_OVERRIDE_RATIO = 4


class BoilerplateHint(IntEnum):
    """How strongly an element's tag and attributes indicate boilerplate.

    ``DOUBTFUL`` may be a coincidental name match. ``FRAME`` is boilerplate unless it wraps the
    content. ``FURNITURE`` has an unambiguous boilerplate name, and ``LANDMARK`` a boilerplate tag.
    """

    NONE = 0
    DOUBTFUL = 1
    FRAME = 2
    FURNITURE = 3
    LANDMARK = 4


class Region(IntEnum):
    """A page region declared by the markup, ordered from least to most likely to be the article."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class MarkupLabel(IntEnum):
    """A block's markup-based classification after the hints have been validated."""

    OUTSIDE = 0
    DOUBTFUL = 1
    UNKNOWN = 2
    IN_ARTICLE = 3


class HintedElement(NamedTuple):
    """An element's boilerplate hint, enclosing region and block index range."""

    hint: BoilerplateHint
    region: Region
    start: int
    end: int


class CharCounts(NamedTuple):
    """Non-link character counts: in total, and within prose, ``<main>``, articles and the title."""

    text: float
    prose: float
    main: float
    article: float
    title: float


def get_boilerplate_hint(
    tag: str, attributes: Mapping[str, str], parent_region: Region
) -> BoilerplateHint:
    """Derive a boilerplate hint from an element's tag, role, class and ID."""
    # Within the main region or an article, a header contains the title.
    exempt_names = {"header"} if parent_region > Region.UNMARKED else set()
    hint = BoilerplateHint.NONE
    has_content_word = False
    for key in ("role", "class", "id"):
        for token in attributes.get(key, "").split():
            words = {word.lower() for word in NAME_PART_PATTERN.findall(token)}
            matched_words = words & BOILERPLATE_WORDS - exempt_names
            if not matched_words or words & MODIFIER_WORDS:
                has_content_word |= bool(words & CONTENT_WORDS)
            elif words - matched_words <= STRUCTURE_WORDS:
                hint = max(
                    hint,
                    (
                        BoilerplateHint.FRAME
                        if matched_words <= {"header", "widget"}
                        else BoilerplateHint.FURNITURE
                    ),
                )
            elif key != "id" and matched_words - AMBIGUOUS_WORDS:
                hint = max(hint, BoilerplateHint.FRAME)
            elif key != "id" or tag not in TITLED_TAGS:
                hint = max(hint, BoilerplateHint.DOUBTFUL)
    if tag in LANDMARK_TAGS:
        return BoilerplateHint.LANDMARK
    hint = min(hint, BoilerplateHint.FRAME) if has_content_word else hint
    return (
        max(hint, BoilerplateHint.FRAME) if tag in FRAME_TAGS - exempt_names else hint
    )


def classify_blocks_by_markup(
    block_counts: Sequence[CharCounts], elements: Sequence[HintedElement]
) -> list[MarkupLabel]:
    """Label blocks by applying hints, strongest first. Later checks ignore excluded blocks' text."""
    char_counts = np.array(block_counts, float).reshape(-1, len(CharCounts._fields))
    labels = np.full(len(block_counts), MarkupLabel.UNKNOWN.value)
    for hint in sorted({element.hint for element in elements}, reverse=True):
        mask = _covered_block_mask(
            char_counts, [element for element in elements if element.hint is hint]
        )
        hint_label = (
            MarkupLabel.DOUBTFUL
            if hint is BoilerplateHint.DOUBTFUL
            else MarkupLabel.OUTSIDE
        )
        labels[mask] = labels[mask].clip(max=hint_label)
        char_counts[labels == MarkupLabel.OUTSIDE] = 0
    if (article_mask := _find_article_blocks(CharCounts(*char_counts.T))) is not None:
        labels = np.where(article_mask, MarkupLabel.IN_ARTICLE, MarkupLabel.OUTSIDE)
    return list(map(MarkupLabel, labels.tolist()))


def _covered_block_mask(
    char_counts: np.ndarray, elements: Sequence[HintedElement]
) -> np.ndarray:
    """Return a mask of the blocks inside any of ``elements``, ignoring content wrappers."""
    prefix_sums = np.vstack(
        [np.zeros(char_counts.shape[1]), char_counts.cumsum(axis=0)]
    )
    depth_changes = np.zeros(len(prefix_sums), int)
    for element in elements:
        inside = prefix_sums[element.end] - prefix_sums[element.start]
        if not _is_wrapper(
            element, CharCounts(*inside), CharCounts(*prefix_sums[-1] - inside)
        ):
            depth_changes[[element.start, element.end]] += 1, -1
    return depth_changes.cumsum()[:-1] > 0


def _is_wrapper(
    element: HintedElement, inside: CharCounts, outside: CharCounts
) -> bool:
    """Return whether an element wraps the page's main content despite its boilerplate hint."""
    if inside.main and element.region is Region.UNMARKED:
        return True
    has_article = inside.article > 0 and element.region < Region.ARTICLE
    has_content = has_article or (inside.title > 0 and inside.prose > 0)
    has_most_text = inside.text > outside.text
    if element.hint >= BoilerplateHint.FURNITURE:
        return has_content and not outside.prose and not outside.article
    if element.hint is BoilerplateHint.FRAME:
        ratio = HINT_OVERRIDE_RATIO if outside.article or outside.title else 1
        is_dominant = has_most_text and (
            has_content or inside.prose > ratio * outside.prose
        )
        is_aside = element.region is Region.ARTICLE and outside.title > 0
        return (has_article and inside.title > 0) or (is_dominant and not is_aside)
    return has_most_text or has_article


def _find_article_blocks(char_counts: CharCounts) -> np.ndarray | None:
    """Return a mask of the blocks marked up as the article, or None if at most a teaser is marked.

    Each count is a per-block array. Blocks in ``<main>`` before an article count as its lead.
    """
    in_main = char_counts.main > 0
    in_article = char_counts.article > 0
    in_article_or_lead = in_article | (in_main & (in_article.cumsum() == 0))
    for mask in (in_article_or_lead, in_main | in_article):
        has_enough_text = (
            HINT_OVERRIDE_RATIO * char_counts.text[mask].sum()
            > char_counts.prose[~mask].sum()
        )
        if has_enough_text or char_counts.title[mask].any():
            return mask
    return None
