"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier estimates each text block's log odds of being content from text and markup
features. The log odds become the source and sink edge capacities. Blocks that are adjacent or share
a container are connected by edges whose capacity decreases with DOM distance. The minimum cut gives
the lowest-cost labelling of the whole page, so a short line inside the article is kept and an
isolated sentence among menus is dropped.

The classifier is weakly supervised, using the input pages whose markup identifies the article.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.llm.blocks import (
    flatten_lists,
    matrix_to_list_array,
    row_blocks,
    make_text_udf,
)
from twinsift.llm.html_blocks import CONTAINERS, HEADINGS, Block, Element, split_page
from twinsift.llm.min_cut import min_cut_source_side
from twinsift.llm.sampling import sample_by_hash, sample_by_key
from twinsift.operators.skew import ensure_parallelism

# Prior weight of each block feature, used as both the initial value and the regularisation target.
PRIOR = {
    "constant": -4.5,
    "log_words": 0.9,
    "link_share": -3.0,
    "link_share_of_group": -7.0,
    "ends_sentence": 0.7,
    "is_heading": 0.5,
    "is_title": 2.5,
    "has_stock_phrase": -1.5,
    "in_densest_container": 4.5,
    "in_article": 4.0,
    "outside_article": -8.0,
    "in_boilerplate_element": -13.0,
    "in_partly_named_box": -8.0,
    "in_partly_named_text": -2.5,
    "is_advert_label": -10.0,
}

# Features from this index onwards rely on element names and landmarks, which many pages lack.
_MARKUP_FEATURE_INDEX = [*PRIOR].index("in_article")

# Tags and class, id or role keywords that indicate boilerplate. Names like has-sidebar are exempt.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = (
    "ads? adsbygoogle advert[a-z]* alertdialog banner breadcrumbs? comments? complementary consent "
    "contentinfo cookies? copyright disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination paywall popup promo[a-z]* recommended related "
    "replies reply respond responses share sharing side-?bar signup skip social sponsor[a-z]* "
    "subscribe toolbar topbar widgets?"
).split()
# A keyword may have a position prefix and a layout suffix, as in topnav and commentlist.
_WORD_OF_NAME = (
    r"(?<!\S)(?!(?:category|has|no|tag|with)[-_])(?:\S*[^a-z\s])?(?:main|page|side|site|sub|top)?"
    r"(?:{})(?:area|bar|block|box|links|list|posts|slot|wrap)?(?![a-z])"
)
_BOILERPLATE_NAME = re.compile(_WORD_OF_NAME.format("|".join(_BOILERPLATE_WORDS)))

# Position and layout words. Any other extra word makes a name only a partial boilerplate match.
_LAYOUT_WORDS = (
    "area bar block body bottom box buttons? container content form icons? inline inner items? "
    "left links? list main page panel posts? primary right section side site slot sub text top "
    "unit wrap wrapper"
).split()
_WHOLE_NAME = (
    r"(?<!\S)(?:(?:{1})[-_\d]*){{0,3}}(?:{0})(?:[-_\d]*(?:{0}|{1})){{0,3}}[-_\d]*(?!\S)"
)
_BOILERPLATE_ONLY = re.compile(
    _WHOLE_NAME.format("|".join(_BOILERPLATE_WORDS), "|".join(_LAYOUT_WORDS))
)

# Elements whose names often describe their topic rather than their role.
_TEXT_TAGS = HEADINGS | {"article", "p", "section"}

_HEADER_NAME = re.compile(
    r"(?<!\S)(?:(?:global|main|page|site|top)[-_]+)?header(?![a-z])"
)
_CONTENT_NAME = re.compile(
    r"(?<!\S)(?:article|content|h?entry|main|post|story)(?:[-_]*(?:body|content|text))?(?!\S)"
)

# Common boilerplate phrases, end-of-article headings and advert labels.
_BOILERPLATE_PHRASES = (
    "©",
    "advertis",
    "cookie",
    "newsletter",
    "privacy",
    "rights reserved",
    "sponsor",
)
_CLOSING_HEADING = re.compile(
    r"(?i)(?:\d+ )?(?:(?:reader |user )?comments|comentarios|commentaires|kommentare|replies"
    r"|1 comment|leave a (?:comment|reply)|related (?:articles|posts|stories))[\W\d]*"
)
_ADVERT_LABEL = re.compile(
    r"(?i)(?:advertisement|anzeige|publicidad|publicité|sponsored)\b\W*"
)

# Log-odds penalty for labelling adjacent blocks differently, and capacity per unit of log odds.
_SMOOTHNESS = 1.5
_UNIT = 100

# Score bonus for a title, in characters, when selecting the densest container.
_TITLE_CHARS = 200

_FIT_STEPS = 100


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main")


def _is_continuation(other: Element, base: Element) -> bool:
    """Check whether two containers are sections or named siblings with the same tag and names."""
    is_match = (other.parent, other.tag, other.names) == (
        base.parent,
        base.tag,
        base.names,
    )
    return is_match and (base.tag == "section" or bool(base.names))


def _ends_sentence(text: str) -> bool:
    return text.rstrip("\"'”’»)").endswith((".", "!", "?", "…", "。"))


def _is_advert(block: Block) -> bool:
    """Check whether a block contains only an advert label and links."""
    label = _ADVERT_LABEL.match(block.text)
    return (
        bool(label)
        and len(block.text) - label.end() <= block.link_chars + block.n_links
    )


def _closing_headings(blocks: list[Block]) -> set[Element]:
    """Find headings such as "3 comments", excluding any between a title and its first sentence."""
    headings, is_after_sentence = set(), False
    for block in blocks:
        if block.element.tag not in HEADINGS:
            is_after_sentence |= _ends_sentence(block.text)
        elif block.element.tag == "h1":
            is_after_sentence = False
        elif is_after_sentence and _CLOSING_HEADING.fullmatch(block.text):
            headings.add(block.element)
    return headings


def _extract_block_features(
    block: Block, parent_link_density: float, in_densest_container: bool
) -> tuple:
    """Compute block features. Group link density is the parent's unless the block has 2+ links."""
    text = block.text
    lowercase_text = block.text.lower()
    return (
        1,
        math.log1p(max(text.count(" ") + 1, len(text) / 12)),
        block.link_chars / len(text),
        block.link_chars / len(text) if block.n_links > 1 else parent_link_density,
        _ends_sentence(text),
        block.element.tag in HEADINGS,
        block.element.tag == "h1",
        any(phrase in lowercase_text for phrase in _BOILERPLATE_PHRASES),
        in_densest_container,
    )


class Page:
    """A parsed page with ``blocks``, ``features`` and, if the article is marked up, ``labels``."""

    def __init__(self, html: str) -> None:
        self._elements, self.blocks = split_page(html, _BOILERPLATE_ONLY)
        self._container: dict[Element, Element] = {}
        for element in self._elements:
            is_container = element.tag in CONTAINERS
            self._container[element] = (
                element if is_container else self._container[element.parent]
            )
        boilerplate, partial_boxes, partial_text = self._named_boilerplate()
        self._named = boilerplate | partial_boxes
        self._titled = {
            self._container[el] for el in +self._prose(self._named) if el.tag == "h1"
        }
        article = self._article()
        link_densities = self._link_shares()
        rows = [
            _extract_block_features(
                block, link_densities.get(block.element.parent, 0), in_densest
            )
            for block, in_densest in zip(self.blocks, self._within(self._densest()))
        ]
        in_article = self._within(article)
        masks = [
            [block.element in group for block in self.blocks]
            for group in (
                boilerplate,
                partial_boxes - boilerplate,
                partial_text - self._named,
            )
        ]
        masks.append([*map(_is_advert, self.blocks)])
        markup = np.array([in_article, ~in_article & bool(article), *masks], float).T
        self.features = np.hstack(
            [np.array(rows, float).reshape(-1, _MARKUP_FEATURE_INDEX), markup]
        )
        self.labels = in_article & ~np.array(masks[0], bool) if article else None

    def _totals(self, counts: Counter) -> Counter:
        """Aggregate per-element counts into subtree totals, in place."""
        for element in reversed(self._elements):
            if element in counts:
                counts[element.parent] += counts[element]
        return counts

    def _prose(self, excluded: set[Element]) -> Counter:
        """Count the non-link characters in each element's own blocks."""
        chars = Counter()
        for block in self.blocks:
            if block.element not in excluded:
                chars[block.element] += len(block.text) - block.link_chars
        return chars

    def _link_shares(self) -> dict[Element | None, float]:
        """Compute the link density of each subtree, excluding elements marked as boilerplate."""
        link_chars = Counter()
        for block in self.blocks:
            if block.link_chars and block.element not in self._named:
                link_chars[block.element] += block.link_chars
        chars = self._totals(self._prose(self._named))
        return {el: n / (n + chars[el]) for el, n in self._totals(link_chars).items()}

    def _within(self, roots: list[Element]) -> np.ndarray:
        """Flag the blocks under ``roots``, plus the preceding heading if none is a title."""
        subtree = set(roots)
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        mask = np.array([block.element in subtree for block in self.blocks], bool)
        tags = np.array([block.element.tag for block in self.blocks], object)
        if "h1" not in tags[mask]:
            is_title = (tags[:-1] == "h1") | ((tags[:-1] == "h2") & (tags[1:] != "h2"))
            mask[:-1] |= is_title & mask[1:]
        return mask

    def _holders(self, tag: str, excluded: set[Element]) -> Counter:
        matches = (element for element in self._elements if element.tag == tag)
        return self._totals(
            Counter(element for element in matches if element not in excluded)
        )

    def _n_hints(self, container: Element) -> int:
        """Count a container's content signals (0-2): its own title and a content-like name."""
        return (container in self._titled) + bool(_CONTENT_NAME.search(container.names))

    def _wrappers(
        self, site_headers: set[Element], closing_headings: set[Element]
    ) -> set[Element]:
        """Find the elements enclosing the article, which are exempt from boilerplate matching.

        The article is located by the highest-level heading whose scope has over 10% of the text.
        """
        chars = self._totals(self._prose(set()))
        scopes = {None: None}
        for element in self._elements:
            scopes[element] = (
                element if element.tag == "article" else scopes[element.parent]
            )
        excluded = site_headers | closing_headings
        headings = (
            el for el in self._elements if el.tag in HEADINGS and el not in excluded
        )
        scope_chars = {el: chars[scopes[el] or self._container[el]] for el in headings}
        major_headings = (
            el for el, n_chars in scope_chars.items() if n_chars > chars[None] / 10
        )
        headline = min(
            major_headings, key=lambda el: (el.tag, -scope_chars[el]), default=None
        )
        ancestors = self._totals(Counter([headline])) if headline else Counter()
        title_counts = self._holders("h1", site_headers)
        candidates = (ancestors + title_counts) or self._holders("article", set())
        wrappers = {
            el for el in candidates if chars[el] > chars[None] / 2
        } - site_headers
        is_certain = scopes[headline] and (headline.tag == "h1" or not title_counts)
        wrappers.update(
            el
            for el in ancestors
            if is_certain and el and el.tag not in _BOILERPLATE_TAGS
        )
        return wrappers.union(self._holders("main", set()))

    def _site_headers(self) -> set[Element]:
        """Find the elements in headers that do not belong to an article."""
        article_elements, header_elements = set(), set()
        for element in self._elements:
            is_header = element.tag == "header" or _HEADER_NAME.search(element.names)
            if _is_article(element) or element.parent in article_elements:
                article_elements.add(element)
            elif (
                is_header and element.box is element
            ) or element.parent in header_elements:
                header_elements.add(element)
        return header_elements

    def _named_boilerplate(self) -> tuple[set[Element], set[Element], set[Element]]:
        """Return the elements in boilerplate, partially matched boxes and partially matched text.

        Boilerplate is identified by its tag, a full name match or a preceding closing heading.
        """
        site_headers = self._site_headers()
        closing_headings = _closing_headings(self.blocks)
        wrappers = self._wrappers(site_headers, closing_headings)
        title_counts = self._holders("h1", set())
        boilerplate = set()
        partial_boxes = set()
        partial_text = set()
        closed_parents = set()
        for element in self._elements:
            for group in (boilerplate, partial_boxes, partial_text):
                if element.parent in group:
                    group.add(element)
            if element in closing_headings:
                closed_parents.add(element.parent)
            if element.box is not element or element in wrappers:
                continue
            is_after_article = (
                element.parent in closed_parents and element not in title_counts
            )
            has_boilerplate_role = (
                element.tag in _BOILERPLATE_TAGS or element in site_headers
            )
            if (
                is_after_article
                or has_boilerplate_role
                or _BOILERPLATE_ONLY.search(element.names)
            ):
                boilerplate.add(element)
            elif _BOILERPLATE_NAME.search(element.names):
                (partial_text if element.tag in _TEXT_TAGS else partial_boxes).add(
                    element
                )
        return boilerplate, partial_boxes, partial_text

    def _article(self) -> list[Element]:
        """Find the article with the title or most of the text, falling back to a main container."""
        chars = self._totals(self._prose(self._named))
        title_counts = self._holders("h1", self._named)

        def rank_key(el: Element) -> tuple:
            is_prominent = el in title_counts or chars[el] > chars[None] / 2
            return is_prominent and el.tag == "article", el in title_counts, chars[el]

        landmarks = (
            el for el in self._elements if _is_article(el) or self._n_hints(el) == 2
        )
        candidates = (
            el for el in landmarks if el in title_counts or chars[el] > chars[None] / 3
        )
        return heapq.nlargest(1, candidates, key=rank_key)

    def _densest(self) -> list[Element]:
        """Find the container with the most text and its continuations, discounting nested text."""
        scores = Counter()
        for element, chars in self._prose(self._named).items():
            container = self._container[element]
            weight = chars + _TITLE_CHARS * (element.tag == "h1")
            scores[container] += weight + self._n_hints(container) * chars
            if container.parent:
                discount = 0.8 if container is element else 0.5
                scores[self._container[container.parent]] += discount * weight
        best = max(scores, key=scores.get, default=None)
        return [
            other for other in scores if other is best or _is_continuation(other, best)
        ]

    def ties(self) -> Iterator[tuple[int, int, int]]:
        """Yield edges linking each block to its predecessors on the page and in its container."""
        last_index: dict[Element, int] = {}
        for index, block in enumerate(self.blocks):
            if index:
                yield index - 1, index, round(
                    _UNIT * _SMOOTHNESS / max(1, block.distance - 1)
                )
            container = self._container[block.element]
            if last_index.get(container, index - 1) != index - 1:
                yield last_index[container], index, round(_UNIT * _SMOOTHNESS)
            last_index[container] = index

    def main_text(self, weights: np.ndarray) -> str:
        """Return the blocks on the content side of the minimum cut, joined by spaces."""
        gains = np.rint(_UNIT * self.features @ weights).astype(int).tolist()
        is_content = min_cut_source_side(gains, self.ties())
        return " ".join(
            block.text for block, keep in zip(self.blocks, is_content) if keep
        )


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 1000,
    max_blocks: int = 20_000,
    prior_strength: float = 0.1,
) -> np.ndarray:
    """Fit the ``PRIOR`` feature weights on up to ``max_blocks`` blocks from ``max_pages`` pages.

    Only pages whose markup identifies the article provide training examples. Each example is also
    included with its markup features zeroed, so the model generalises to pages without that markup.
    ``prior_strength`` controls L2 regularisation towards the prior. With no examples, the prior
    weights are returned.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in row_blocks(batches):
            labelled = [
                page for page in map(Page, texts.to_pylist()) if page.labels is not None
            ]
            rows = [np.column_stack([page.features, page.labels]) for page in labelled]
            if rows:
                yield pa.record_batch(
                    {"example": matrix_to_list_array(np.concatenate(rows))}
                )

    sample = sample_by_key(pages.select("page_id", "html"), "page_id", max_pages)
    examples = sample.selectExpr("html AS text").mapInArrow(
        build_examples, "example array<double>"
    )
    flat_examples = flatten_lists(
        sample_by_hash(examples, max_blocks).toArrow()["example"]
    )[1]
    features, labels = np.hsplit(
        flat_examples.reshape(-1, len(PRIOR) + 1), [len(PRIOR)]
    )
    without_markup = features * (np.arange(len(PRIOR)) < _MARKUP_FEATURE_INDEX)
    features = np.vstack([features, without_markup])
    labels = np.vstack([labels, labels])
    weights = prior = np.array([*PRIOR.values()])
    n_examples = max(1, len(labels))
    hessian_bound = features.T @ features / (4 * n_examples) + prior_strength * np.eye(
        len(PRIOR)
    )
    for _ in range(_FIT_STEPS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels[:, 0]
        gradient = features.T @ errors / n_examples + prior_strength * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    The full ``html`` is parsed. The text is empty if the HTML is null or has no content, and blocks
    with equal cost on both sides of the cut are dropped. Duplicate rows and null IDs or URLs are
    preserved, other columns are ignored, and empty input yields an empty result.
    """

    def extract(documents: pa.Array) -> pa.Array:
        texts = [Page(html).main_text(weights) for html in documents.to_pylist()]
        return pa.array(texts, pa.string())

    text = make_text_udf(extract, "string")("html").alias("text")
    extracted = ensure_parallelism(pages, ["page_id"]).select("page_id", "url", text)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
