"""Propagate paragraph scores up the HTML tree and select the highest-scoring container."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from tallymill.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, Block, Box

# Fraction of a paragraph's score added to each ancestor container, from the innermost outwards.
ANCESTOR_LEVEL_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
# A paragraph scores one point for reaching PARAGRAPH_CHARS, plus one per CHARS_PER_POINT.
PARAGRAPH_CHARS, CHARS_PER_POINT = 25, 100
# Score multiplier, applied once for being inside content markup and once for being under a headline.
CONTENT_BONUS = 2

_COMMAS = ",，、،"
_SENTENCE_END = re.compile(r"[.!?。](?: |$)")
_EMBEDDED_CONTENT_TAGS = {"pre", "table", "figure", "blockquote"}


@dataclass(slots=True)
class BoxStats:
    """Text statistics for a box's subtree. `own_points` excludes nested container levels."""

    chars: int = 0
    link_chars: int = 0
    paragraphs: int = 0
    has_title: bool = False
    has_sentence: bool = False
    has_content: bool = False
    has_exhibit: bool = False
    asks: bool = False
    points: float = 0.0
    own_points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def is_appeal(self) -> bool:
        """Whether this is an input or call to action with at most one paragraph and no embeds."""
        return self.asks and self.paragraphs <= 1 and not self.has_exhibit


def compute_box_stats(boxes: list[Box], blocks: list[Block]) -> Mapping[Box, BoxStats]:
    stats_by_box = defaultdict(BoxStats)
    for box, text, link_chars in blocks:
        stats = stats_by_box[box]
        stats.chars += len(text)
        stats.link_chars += link_chars
        stats.paragraphs += box.tag not in HEADING_TAGS
        stats.has_sentence |= bool(_SENTENCE_END.search(text))
    for box in reversed(boxes[1:]):
        child_stats = stats_by_box[box]
        parent_stats = stats_by_box[box.parent]
        child_stats.asks |= box.asks
        parent_stats.asks |= child_stats.asks and not (
            child_stats.chars and box.tag in CONTAINER_TAGS
        )
        if not child_stats.chars:
            continue
        child_stats.has_title |= box.tag in ("h1", "main")
        child_stats.has_content |= box.content
        child_stats.has_exhibit |= box.tag in _EMBEDDED_CONTENT_TAGS
        parent_stats.chars += child_stats.chars
        parent_stats.link_chars += child_stats.link_chars
        parent_stats.paragraphs += child_stats.paragraphs
        parent_stats.has_title |= child_stats.has_title
        parent_stats.has_sentence |= child_stats.has_sentence
        parent_stats.has_content |= child_stats.has_content
        parent_stats.has_exhibit |= child_stats.has_exhibit
    return stats_by_box


def score_containers(
    boxes: list[Box],
    blocks: list[Block],
    stats_by_box: Mapping[Box, BoxStats],
    weights: Mapping[Box, float],
) -> None:
    """Add each paragraph's score to its ancestor containers, updating `stats_by_box` in place.

    Nested containers with identical text count as one level, represented by the outermost. A
    paragraph's score is multiplied by the lowest of the `weights` of its enclosing boxes, and
    scores do not propagate out of boilerplate.
    """
    container_by_box = {boxes[0]: boxes[0], None: None}
    effective_weights = {boxes[0]: 1}
    boilerplate_containers = set()
    for box in boxes[1:]:
        parent_container = container_by_box[box.parent]
        is_new_level = (
            box.tag in CONTAINER_TAGS
            and stats_by_box[box].chars < stats_by_box[parent_container].chars
        )
        container_by_box[box] = box if is_new_level else parent_container
        parent_container.content |= (
            box.content
            and stats_by_box[box].chars == stats_by_box[parent_container].chars
        )
        effective_weights[box] = min(effective_weights[box.parent], weights.get(box, 1))
        if (
            box.furniture
            and stats_by_box[box].chars == stats_by_box[container_by_box[box]].chars
        ):
            boilerplate_containers.add(container_by_box[box])

    for box, text, link_chars in blocks:
        non_link_chars = len(text) - link_chars
        points = (
            min(non_link_chars / PARAGRAPH_CHARS, 1) + non_link_chars / CHARS_PER_POINT
        )
        points = effective_weights[box] * (points + sum(map(text.count, _COMMAS)))
        container = container_by_box[box]
        stats_by_box[container].own_points += points
        for level_weight in ANCESTOR_LEVEL_WEIGHTS:
            stats_by_box[container].points += level_weight * points
            if container in boilerplate_containers or not (
                container := container_by_box[container.parent]
            ):
                break


def find_best_container(boxes: list[Box], stats_by_box: Mapping[Box, BoxStats]) -> Box:
    """Return the highest-scoring container, or its enclosing <article> if it has one."""
    content_boxes = (box for box in boxes if box.content)
    bonus_regions = collect_subtrees(content_boxes, boxes), collect_subtrees(
        _find_headline_ancestors(boxes, stats_by_box), boxes
    )

    def compute_score(box: Box) -> float:
        bonus = CONTENT_BONUS ** sum(box in region for region in bonus_regions)
        return stats_by_box[box].points * (1 - stats_by_box[box].link_density) * bonus

    best = ancestor = max(boxes, key=compute_score)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor or best


def collect_subtrees(roots: Iterable[Box], boxes: list[Box]) -> set[Box]:
    """Return `roots` and all of their descendants."""
    subtree_boxes = set(roots)
    for box in boxes:
        if box.parent in subtree_boxes:
            subtree_boxes.add(box)
    return subtree_boxes


def _find_headline_ancestors(
    boxes: list[Box], stats_by_box: Mapping[Box, BoxStats]
) -> Iterable[Box]:
    """Return the ancestors of each <h1>, up to and including the first that has other text."""
    headline_chars = {}
    for box in reversed(boxes[1:]):
        chars = stats_by_box[box].chars
        if chars and (box.tag == "h1" or chars == headline_chars.get(box)):
            headline_chars[box.parent] = chars
    return headline_chars.keys()
