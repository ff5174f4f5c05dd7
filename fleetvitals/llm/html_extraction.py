"""Main-text extraction using tag-path ratios, based on Wu et al., "Web News Extraction via Path Ratios".

Blocks with the same tag path have the same role in a page, and article paths contain more text and punctuation than
other paths. Both features are summed per path and normalized by its block count, smoothed across neighbouring paths
so that headings and lists score like the surrounding paragraphs, fused into one score, and thresholded relative to
the page's top-scoring path.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.batches import map_batches
from fleetvitals.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from fleetvitals.llm.html_furniture import is_landmark, remove_boilerplate_blocks

DEFAULT_SCORE_THRESHOLD = 1 / 3

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…،؛؟।。，、；：！？]")
# Page layout tags. All others, such as lists, quotes and tables, only structure the text they contain.
_LAYOUT_TAGS = frozenset("article aside div footer form header main nav".split())
# A div that wraps only these tags is treated as content rather than layout.
_INSET_TAGS = frozenset("blockquote figure pre table".split())
_NEIGHBOUR_WEIGHT = 0.4
# Text weights: the decay per step away from the title, the weight outside the article or main element, and the
# weight outside one that contains both the title and body text.
_STEP_WEIGHT = 0.5
_OUTSIDE_WEIGHT = 0.1
_LEAST_WEIGHT = 0.005
_MAX_LINK_DENSITY = 2 / 3
_MAX_BLOCKS_AFTER_TITLE = 3
_MAX_TAGLINE_CHARS = 160


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each row of ``pages(page_id, url, html)``, without a shuffle.

    ``text`` is the page's article: the blocks whose path scores at least ``threshold`` times the top score, ties
    included, joined by spaces in document order. Character references are decoded and whitespace is collapsed.
    Pages are never truncated, and malformed markup is parsed on a best-effort basis. A null or empty page, or one
    without an article, yields an empty string. Rows are processed independently: null and duplicate ids and URLs
    are passed through, other columns are ignored, and empty input produces empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> tuple:
        return (
            batch["page_id"],
            batch["url"],
            [
                extract_article_text(html or "", threshold)
                for html in batch["html"].to_pylist()
            ],
        )

    input_df = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return map_batches(
        input_df, extract_batch, "page_id bigint, url string, text string"
    )


def extract_article_text(html: str, threshold: float = DEFAULT_SCORE_THRESHOLD) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_blocks(html.removeprefix("\N{BYTE ORDER MARK}"))
    blocks = remove_boilerplate_blocks(elements, blocks)
    outline = _PageOutline(elements, blocks)
    paths = [outline.add(block) for block in blocks]
    scores = _fused_scores(set(paths))
    min_score = threshold * max(scores.values(), default=0)
    selected = [
        index
        for index, path in enumerate(paths)
        if scores[path] >= min_score and scores[path] > 0
    ]
    if selected and outline.title and not _is_link_heavy(outline.title):
        # The title is often in a separate container just before the body text.
        index = blocks.index(outline.title)
        if (
            0 < selected[0] - index <= _MAX_BLOCKS_AFTER_TITLE + 1
            and blocks[selected[0]].element.tag != "h1"
        ):
            selected.insert(0, index)
    return " ".join(blocks[index].text for index in selected)


@dataclass(slots=True, eq=False)
class _Path:
    """A tag path from the root, with totals aggregated over its blocks.

    ``region`` is the path prefix ending at the last layout tag, and ``outer`` is a region's enclosing region.
    """

    region: "_Path | None" = None
    outer: "_Path | None" = None
    in_article: bool = False
    children: dict = field(default_factory=dict)
    containers: set = field(default_factory=set)
    blocks: int = 0
    chars: float = 0
    marks: float = 0

    def child(self, segment: object, region: "_Path | None") -> "_Path":
        """Get or create the child path for ``segment``. It belongs to ``region``, or starts a new region if None."""
        if segment not in self.children:
            path = self.children[segment] = _Path(region)
            path.region = region or path
        return self.children[segment]

    def ratios(self) -> tuple[float, float]:
        """Return the text and punctuation ratios: the geometric mean of total and per-block average, per container.

        Dividing by the container count stops a long thread of separately wrapped replies from outscoring the article.
        """
        denominator = math.sqrt(self.blocks) * len(self.containers)
        return self.chars / denominator, self.marks / denominator


class _PageOutline:
    """The tag path, enclosing block container and text weight of each element in a page."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self._sizes = Counter(block.element for block in blocks)
        self._chars: Counter[Element] = Counter()
        for block in blocks:
            self._chars[block.element] += len(block.text) - block.linked_chars
        for element in reversed(elements[1:]):
            self._sizes[element.parent] += self._sizes[element]
            self._chars[element.parent] += self._chars[element]
        root = elements[0]
        descendants = [element for element in elements[1:] if self._sizes[element]]
        self._paths = {root: _Path().child("", None)}
        self._containers = {root: root}
        self._landmarks = {root: None}
        self._contents = defaultdict(set, {block.element: {"text"} for block in blocks})
        for element in descendants:
            self._contents[element.parent].add(element.tag)
        for element in descendants:
            self._containers[element] = (
                element
                if self._sizes[element] > 1
                else self._containers[element.parent]
            )
            self._landmarks[element] = (
                element if is_landmark(element) else self._landmarks[element.parent]
            )
            self._paths[element] = self._path_to(element)

        titles = [block for block in blocks if block.element.tag == "h1"]
        self.title = min(
            titles,
            key=lambda title: (
                not self._landmarks[title.element],
                _is_link_heavy(title),
            ),
            default=None,
        )
        landmarks = list(filter(is_landmark, descendants))
        if self.title and self._landmarks[self.title.element]:
            origin, downweighted = self.title.element, set()
        elif self.title and self._title_outweighs(landmarks):
            origin = self.title.element
            downweighted = set(landmarks)
        else:
            origin = max(landmarks, key=self._sizes.get, default=root)
            downweighted = set()
        self._weights = self._weights_above(origin)
        for element in descendants:
            factor = _OUTSIDE_WEIGHT if element in downweighted else 1
            self._weights.setdefault(element, factor * self._weights[element.parent])

    def add(self, block: Block) -> _Path:
        """Add a block to its path's totals and return the path. Link-heavy blocks get a separate, zero-weight path."""
        path = self._paths[block.element]
        weight = self._weights[block.element]
        if _is_link_heavy(block) and not (
            block.element.tag in HEADINGS and self._landmarks[block.element]
        ):
            path, weight = path.child("a", path.region), 0
        path.containers.add(self._containers[block.element])
        path.blocks += 1
        path.chars += weight * len(block.text)
        path.marks += weight * (len(_PUNCTUATION_PATTERN.findall(block.text)) + 1)
        return path

    def _title_outweighs(self, landmarks: list[Element]) -> bool:
        """Return whether the text around a title outside any landmark is the main content.

        If so, the article elements are teasers or replies. These tend to repeat, so each article's length is
        divided by the number of articles with the same parent path.
        """
        if any("main" in (landmark.tag, landmark.role) for landmark in landmarks):
            return False
        landmark_ancestors = set()
        for element in landmarks:
            while element and element not in landmark_ancestors:
                landmark_ancestors.add(element)
                element = element.parent
        container = self.title.element
        while container.parent and container.parent not in landmark_ancestors:
            container = container.parent
        body_chars = self._chars[container] - self._chars[self.title.element]
        counts = Counter(self._paths[article.parent] for article in landmarks)
        return all(
            body_chars
            > max(self._chars[a] / counts[self._paths[a.parent]], _MAX_TAGLINE_CHARS)
            for a in landmarks
        )

    def _path_to(self, element: Element) -> _Path:
        parent_path = self._paths[element.parent]
        landmark = self._landmarks[element]
        contents = self._contents[element]
        is_container = self._sizes[element] > 1
        in_article = landmark is not None and landmark.tag == "article"
        is_layout = (
            (
                element.tag in _LAYOUT_TAGS
                and not (element.tag == "div" and contents <= _INSET_TAGS)
            )
            or (element.tag == "td" and is_container)
            or (
                element.tag == "li"
                and is_container
                and not contents.isdisjoint(["p", "div"])
            )
            or (element.tag == "section" and bool(element.classes) and not in_article)
            or "-" in element.tag
        )
        # Each article gets a unique path segment. Containers without a class are distinguished by their child tags.
        signature = element.classes or (
            frozenset(contents) if is_layout and is_container and not in_article else ""
        )
        segment = element if element.tag == "article" else (element.tag, signature)
        path = parent_path.child(segment, None if is_layout else parent_path.region)
        if is_layout and not is_landmark(element):
            path.outer, path.in_article = parent_path.region, in_article
        return path

    def _weights_above(self, element: Element) -> dict[Element, float]:
        """Return weights for ``element`` and its ancestors, decaying at each ancestor that adds more blocks."""
        weights = {element: 1.0}
        weight = 1.0
        decay = 1.0
        is_title = element.tag == "h1"
        while parent := element.parent:
            if is_landmark(element):
                decay = (
                    _LEAST_WEIGHT
                    if is_title and self._sizes[element] > 1
                    else _OUTSIDE_WEIGHT
                )
            if self._sizes[parent] > self._sizes[element]:
                weight = max(weight * decay, _LEAST_WEIGHT)
                decay = _STEP_WEIGHT
            weights[parent], element = weight, parent
        return weights


def _is_link_heavy(block: Block) -> bool:
    return block.linked_chars > _MAX_LINK_DENSITY * len(block.text)


def _fused_scores(paths: set[_Path]) -> dict[_Path, float]:
    """Score each path as the product of its smoothed ratios, or 0 if it has no text of its own."""
    ratios = {path: path.ratios() for path in paths}
    chars, punctuation = (
        _smooth_ratios({path: pair[feature] for path, pair in ratios.items()})
        for feature in (0, 1)
    )
    return {
        path: chars[path.region] * punctuation[path.region] if path.chars else 0
        for path in paths
    }


def _smooth_ratios(ratios: dict[_Path, float]) -> dict[_Path, float]:
    """Return each region's maximum path ratio plus a fraction of the maximum among its neighbours.

    A region's neighbours are its parent and child regions. Within an article, regions without text are skipped
    and siblings also count as neighbours. Smoothing never crosses the boundary of an article or of the main
    element.
    """
    region_ratios = defaultdict(float)
    children = defaultdict(list)
    for path, ratio in ratios.items():
        region_ratios[path.region] = max(region_ratios[path.region], ratio)
    for region in sorted(region_ratios, key=region_ratios.get, reverse=True):
        while (
            region.outer
            and region.outer.in_article
            and region.outer not in region_ratios
        ):
            region.outer = region.outer.outer
        children[region.outer].append(region)

    def get_neighbours(region: _Path) -> list[_Path]:
        siblings = children[region.outer][:2] if region.in_article else []
        return [
            other
            for other in (region.outer, *children[region][:1], *siblings)
            if other is not region
        ]

    return {
        region: ratio
        + _NEIGHBOUR_WEIGHT
        * max(region_ratios.get(other, 0) for other in get_neighbours(region))
        for region, ratio in region_ratios.items()
    }
