"""A page's tag path tree, with text ratios per path, markup-based weights and propagation factors between paths."""

import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from hitmill.llm.html_blocks import PROSE_TAGS, Block, Element, BoilerplateHint

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")

# Multiplier for the ratios of an element and its descendants, by boilerplate hint.
_MARKING_WEIGHTS = {
    BoilerplateHint.NONE: 1,
    BoilerplateHint.DOUBTFUL: 0.02,
    BoilerplateHint.NAMED: 0.004,
    BoilerplateHint.DECLARED: 0.001,
    BoilerplateHint.HIDDEN: 0,
}

# Boost applied inside an article and again in the headline's container, which very short articles need.
# It also applies to a paragraph run outside that container, if the run is the page's largest or is inside an article.
_EMPHASIS_FACTOR = 4

# Fraction of a ratio that propagates into and out of a container. Containers within an article are parts of
# the same text, while the page body mixes unrelated containers, so little propagates between those.
_INTO_BOX = 0.55
_OUT_OF_BOX = 0.2
_WITHIN_ARTICLE = 0.92

# A list or container with a higher link density is treated as a menu.
_MAX_LINK_DENSITY = 0.8

# The article body must have over this many times the prose of the lead between it and the headline.
_BODY_TO_LEAD_RATIO = 4

# Maximum number of blocks between the main content and a headline outside its container for the two to be linked.
_HEADLINE_DISTANCE = 3

# Maximum length in characters of a byline, or of a commenter's name and date.
_MAX_SIGNATURE_LENGTH = 60

_GROUPING_TAGS = PROSE_TAGS | {"section", "header", "details", "summary"}
_MENU_TAGS = frozenset("ul ol div section".split())


class TagPaths:
    """The tag paths of a page, with IDs assigned parents first. `of_blocks` holds the path ID of each block.

    `ratios` holds each path's text and punctuation ratios, and `weights` a multiplier for both. `steps` is an
    ordered list of (source, target, factor) edges, each propagating a fraction of a ratio from one path to another.
    """

    def __init__(self, blocks: Sequence[Block], elements: Sequence[Element]):
        self._blocks = blocks
        self._sizes = [0, *itertools.accumulate(len(block.text) for block in blocks)]
        self._prose = [
            0,
            *itertools.accumulate(
                len(block.text) * (1 - block.link_share) for block in blocks
            ),
        ]
        self._headline = _headline(blocks, elements)
        self._path_of, self._examples = self._numbered(elements)
        self.of_blocks = [self._path_of[block.element] for block in blocks]
        self.ratios, self._is_run = self._measured()
        self._fullest = int(self.ratios[:, 0].argmax())
        # Detect unlabeled user comments by structure. They remain candidates but get no boost from the enclosing article.
        byline_counts = Counter(
            self._path_of[element] for element in elements if self._is_signed(element)
        )
        self._comments = {path for path, count in byline_counts.items() if count > 1}
        discounts = self._discounts()
        self.weights = self._weights(discounts)
        self.steps = [*self._steps(discounts), *self._steps_to_head()]

    def _numbered(
        self, elements: Sequence[Element]
    ) -> tuple[dict[Element, int], list[Element]]:
        """Return the path ID of each element, and the first element on each path."""
        path_ids = {}
        path_by_element = {}
        first_elements = []
        for element in elements:
            element_key = (
                element.tag,
                element.name,
                element.marking,
                self._is_menu(element),
                self._has_headline(element),
            )
            path_by_element[element] = path_ids.setdefault(
                (path_by_element.get(element.parent), *element_key), len(path_ids)
            )
            if len(first_elements) < len(path_ids):
                first_elements.append(element)
        return path_by_element, first_elements

    def _measured(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's non-link text and punctuation ratios, and whether the path is a paragraph run.

        Ratios are normalized by block and container counts: an article has a run of paragraphs in one container,
        while comments and teasers each have their own.
        """
        totals = [[0.0, 0.0, 0] for _ in self._examples]
        containers = [set() for _ in self._examples]
        for (text, link_density, element), path in zip(
            self._blocks, self.of_blocks, strict=True
        ):
            totals[path][0] += len(text) * (1 - link_density)
            totals[path][1] += len(_PUNCTUATION.findall(text)) * (1 - link_density)
            totals[path][2] += 1
            containers[path].add(_find_container(element))
        text_lengths, punctuation_counts, block_counts = np.array(totals).T
        container_counts = np.array([*map(len, containers)], float)
        normalizer = np.maximum(block_counts * container_counts**3, 1) ** 0.25
        return np.column_stack(
            [
                text_lengths / normalizer,
                np.sign(text_lengths) + punctuation_counts / normalizer,
            ]
        ), (container_counts == 1) & (block_counts > 1)

    def _discounts(self) -> list[float]:
        """Return the boilerplate discount factor for the last element of each path."""
        hints = [
            (
                max(element.marking, BoilerplateHint.DOUBTFUL)
                if self._is_menu(element)
                else element.marking
            )
            for element in self._examples
        ]
        for element in self._story_wrappers():
            hints[self._path_of[element]] = BoilerplateHint.NONE
        return [_MARKING_WEIGHTS[hint] for hint in hints]

    def _story_wrappers(self) -> Iterator[Element]:
        """Yield wrappers of the main content (the path with the most prose) whose names wrongly suggest boilerplate.

        A hint is a false positive if its element also contains the headline. Unless the page declares its article
        elsewhere, so is a `NAMED` hint when a paragraph run directly follows the headline, and a `DOUBTFUL` hint
        when little prose precedes the content or the element is inside an article.
        """
        if self._fullest not in self.of_blocks:
            return
        first_block_index = self.of_blocks.index(self._fullest)
        element = self._blocks[first_block_index].element
        lead_length = (
            self._prose[first_block_index]
            - self._prose[0 if self._headline is None else self._headline + 1]
        )
        articles = (
            other.article
            for other in self._examples
            if other.article and other.tag == "p"
        )
        has_article_elsewhere = not element.article and any(
            article.marking is BoilerplateHint.NONE for article in articles
        )
        has_short_lead = (
            0 <= _BODY_TO_LEAD_RATIO * lead_length < self.ratios[self._fullest, 0]
        )
        is_run_after_headline = (
            self._headline is not None
            and 0 <= lead_length <= _MAX_SIGNATURE_LENGTH
            and self._is_run[self._fullest]
        )
        while element:
            if element.marking in (BoilerplateHint.DOUBTFUL, BoilerplateHint.NAMED):
                is_inside_article = element.article not in (None, element)
                is_likely_content = (
                    (has_short_lead or is_inside_article)
                    if element.marking is BoilerplateHint.DOUBTFUL
                    else is_run_after_headline
                )
                if self._has_headline(element) or (
                    is_likely_content and not has_article_elsewhere
                ):
                    yield element
            element = element.parent

    def _weights(self, discounts: list[float]) -> np.ndarray:
        headline_container = (
            None
            if self._headline is None
            else _find_container(self._blocks[self._headline].element)
        )
        weights = []
        for element, discount in zip(self._examples, discounts, strict=True):
            parent_weight = (
                weights[self._path_of[element.parent]] if element.parent else 1
            )
            parent_weight = (
                min(parent_weight, 1)
                if self._path_of[element] in self._comments
                else parent_weight
            )
            is_outermost_article = (
                element.article is element and not element.parent.article
            )
            weights.append(
                parent_weight
                * discount
                * _EMPHASIS_FACTOR
                ** (is_outermost_article + (element is headline_container))
            )
        for path in np.flatnonzero(self._is_run) if headline_container else ():
            element = self._examples[path]
            if (
                (element.article or path == self._fullest)
                and not headline_container.first
                <= element.first
                < headline_container.stop
            ):
                weights[path] *= _EMPHASIS_FACTOR
        return np.array(weights, float)

    def _steps(self, discounts: list[float]) -> list[tuple[int, int, float]]:
        """Return the propagation edges: bottom-up from each path to its parent, then top-down."""
        upward_edges, downward_edges = [], []
        for path, element in enumerate(self._examples[1:], 1):
            is_container = (
                element.layout is element and _find_container(element) is element
            )
            fills_parent = (
                element.stop - element.first
                == element.parent.stop - element.parent.first
            )
            if fills_parent or (element.tag in PROSE_TAGS and not is_container):
                down_factor = up_factor = 1.0
            elif element.parent.article:
                down_factor = up_factor = (
                    1.0 if element.tag in _GROUPING_TAGS else _WITHIN_ARTICLE
                )
            elif element.parent.parent:
                down_factor = 1.0 if element.tag in _GROUPING_TAGS else _INTO_BOX
                up_factor = _OUT_OF_BOX if is_container else _INTO_BOX
            else:
                down_factor = up_factor = _OUT_OF_BOX
            parent_path = self._path_of[element.parent]
            upward_edges.append((path, parent_path, up_factor))
            downward_edges.append(
                (
                    parent_path,
                    path,
                    down_factor * discounts[path] * (path not in self._comments),
                )
            )
        return upward_edges[::-1] + downward_edges

    def _steps_to_head(self) -> Iterator[tuple[int, int, float]]:
        """Yield edges from the top-scoring path to a headline just before it and to the lead paragraphs between them."""
        if self._headline is None:
            return
        best_path = int((self.ratios[:, 0] * self.weights).argmax())
        paths_after_headline = self.of_blocks[self._headline + 1 :]
        nearby_paths = [
            *itertools.islice(
                (path for path in paths_after_headline if self.weights[path] >= 1),
                _HEADLINE_DISTANCE + 1,
            )
        ]
        if best_path in nearby_paths:
            lead_paths = [
                path
                for path in nearby_paths[: nearby_paths.index(best_path)]
                if self._examples[path].tag == "p"
            ]
            yield from (
                (best_path, path, 1.0)
                for path in (self.of_blocks[self._headline], *lead_paths)
            )

    def _has_headline(self, element: Element) -> bool:
        return (
            self._headline is not None
            and element.first <= self._headline < element.stop
        )

    def _is_menu(self, element: Element) -> bool:
        if element.tag not in _MENU_TAGS or self._has_headline(element):
            return False
        prose_length, total_length = (
            prefix_sums[element.stop] - prefix_sums[element.first]
            for prefix_sums in (self._prose, self._sizes)
        )
        return prose_length < (1 - _MAX_LINK_DENSITY) * total_length

    def _is_signed(self, element: Element) -> bool:
        """Return whether a multi-block container starts with a byline: a short block that is not a heading or paragraph."""
        if element.tag in PROSE_TAGS - {"li"} or element.stop - element.first < 2:
            return False
        first_block = self._blocks[element.first]
        return (
            first_block.element.tag not in _GROUPING_TAGS - {"header"}
            and len(first_block.text) <= _MAX_SIGNATURE_LENGTH
        )


def _headline(blocks: Sequence[Block], elements: Sequence[Element]) -> int | None:
    """Return the block index of the `h1` least likely to be boilerplate, or None if there is no suitable one.

    Prefers the first `h1` in an article, and otherwise the last on the page, since the site name tends to come first.
    """
    effective_hints = {None: BoilerplateHint.NONE}
    for element in elements:
        effective_hints[element] = max(effective_hints[element.parent], element.marking)

    def sort_key(block_index: int) -> tuple:
        element = blocks[block_index].element
        is_boilerplate = effective_hints[element] > BoilerplateHint.NAMED
        return (
            is_boilerplate,
            not element.article,
            effective_hints[element],
            block_index if element.article else -block_index,
        )

    best_index = min(
        (
            block_index
            for block_index, block in enumerate(blocks)
            if block.element.tag == "h1"
        ),
        key=sort_key,
        default=None,
    )
    return None if best_index is None or sort_key(best_index)[0] else best_index


def _find_container(element: Element) -> Element:
    """Return the layout element that contains a block and its siblings."""
    is_single_block = (
        element.stop - element.first == 1 and element.article is not element
    )
    return (
        element.parent.layout
        if element.parent and (element.layout is not element or is_single_block)
        else element
    )
