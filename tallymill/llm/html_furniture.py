"""Remove boilerplate (menus, notices, adverts, forms and user comments) from a page.

Elements marked up as boilerplate are removed unless they wrap the best container. Suspected
boilerplate, which only has a boilerplate-like name, is removed only if its text confirms it.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import pairwise

from tallymill.llm.html_names import BOILERPLATE_PHRASE
from tallymill.llm.html_scores import (
    BoxStats,
    score_containers,
    find_best_container,
    compute_box_stats,
    collect_subtrees,
)
from tallymill.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, Block, Box

# Score weights for text in a form and in a box with a boilerplate name, unless it has a headline.
FORM_TRUST, NAME_TRUST = 1 / 2, 1 / 8
# Link density above which an element is treated as a menu.
MENU_LINK_DENSITY_THRESHOLD = 0.6
# Suspected boilerplate is confirmed if more than this fraction of its text is in blocks that are
# mostly links or contain a boilerplate phrase.
BOILERPLATE_RATIO_THRESHOLD = 0.2

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|kommentare?|commentaires?|comentarios?)[\d ():]*"
    r"|(?=.*\d)[\d ]*(?:replies|responses)[\d ():]*|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Labels shown above adverts, in the same languages.
_ADVERT_LABELS = {"advertisement", "anzeige", "werbung", "publicité", "publicidad"}


def remove_boilerplate(boxes: list[Box], blocks: list[Block]) -> list[Block]:
    """Drop boilerplate and comments, but keep content wrappers such as a page-wide form."""
    stats_by_box = compute_box_stats(boxes, blocks)
    comment_boxes = collect_subtrees(
        _find_comment_sections(boxes, blocks, stats_by_box), boxes
    )
    blocks = [
        block
        for block in blocks
        if block.box not in comment_boxes and not _is_advert_label(block)
    ]
    for box in _confirm_suspected_boilerplate(boxes, blocks, stats_by_box):
        box.furniture = True
    if wrappers := _find_content_wrappers(boxes, blocks, stats_by_box):
        wrapped_boxes = collect_subtrees(wrappers, boxes)
        blocks = [
            block
            for block in blocks
            if block.box in wrapped_boxes or not BOILERPLATE_PHRASE.search(block.text)
        ]
        for box in wrappers:
            box.furniture = box.suspect = False
    boilerplate_boxes = collect_subtrees((box for box in boxes if box.furniture), boxes)
    return [block for block in blocks if block.box not in boilerplate_boxes]


def _confirm_suspected_boilerplate(
    boxes: list[Box], blocks: list[Block], stats_by_box: Mapping[Box, BoxStats]
) -> list[Box]:
    suspect_boxes = [box for box in boxes if box.suspect]
    suspect_subtrees = collect_subtrees(suspect_boxes, boxes)
    boilerplate_chars = defaultdict(int)
    for box, text, link_chars in blocks:
        if box in suspect_subtrees and (
            link_chars > MENU_LINK_DENSITY_THRESHOLD * len(text)
            or BOILERPLATE_PHRASE.search(text)
        ):
            boilerplate_chars[box] += len(text)
    for box in reversed(boxes if boilerplate_chars else ()):
        boilerplate_chars[box.parent] += 0 if box.furniture else boilerplate_chars[box]
    return [
        box
        for box in suspect_boxes
        if stats_by_box[box].is_appeal
        or boilerplate_chars[box]
        > BOILERPLATE_RATIO_THRESHOLD * stats_by_box[box].chars
    ]


def _find_content_wrappers(
    boxes: list[Box], blocks: list[Block], stats_by_box: Mapping[Box, BoxStats]
) -> list[Box]:
    """Return the boilerplate boxes that wrap the best container.

    Boilerplate that could hold an article is included in the scoring, regardless of its size. If
    an <article> or <main> has prose outside boilerplate, only a box with the headline is included.
    """
    boilerplate_boxes = [box for box in boxes if box.furniture]
    boilerplate_subtrees = collect_subtrees(boilerplate_boxes, boxes)
    clean_stats_by_box = compute_box_stats(
        boxes, [block for block in blocks if block.box not in boilerplate_subtrees]
    )
    article_stats = [
        clean_stats_by_box[box] for box in boxes if box.tag in ("article", "main")
    ]
    article_stats = [
        stats for stats in article_stats if stats.paragraphs and stats.has_sentence
    ]
    if any(stats.has_title for stats in article_stats):
        return []
    # A "sidebar-layout" that contains a "sidebar" is a layout wrapper named after its child.
    layout_wrappers = {
        box.parent
        for box in boilerplate_boxes
        if box.naming.doubts & box.parent.naming.doubts
    }

    def compute_weight(box: Box) -> float:
        stats = stats_by_box[box]
        is_site_header = (
            box.tag == "header" or box.naming.tops_the_page
        ) and not stats.has_content
        if stats.has_title and not is_site_header:
            return 1
        if article_stats or box.naming.comments:
            return 0
        if box.tag == "form":
            return NAME_TRUST if stats.asks else FORM_TRUST
        return NAME_TRUST * (stats.has_content or box.suspect or box in layout_wrappers)

    def is_prose_candidate(box: Box, text: str) -> bool:
        container_stats = stats_by_box[
            box if box.tag in CONTAINER_TAGS else box.parent or box
        ]
        is_form_prompt = container_stats.is_appeal and not (
            container_stats.has_title or container_stats.has_content
        )
        is_standalone_notice = (
            BOILERPLATE_PHRASE.search(text) and len(text) == container_stats.chars
        )
        return (
            box not in excluded_boxes
            and not is_form_prompt
            and not is_standalone_notice
        )

    weights = {box: compute_weight(box) for box in boilerplate_boxes}
    if not any(weights.values()):
        return []
    excluded_boxes = collect_subtrees(
        (box for box in boilerplate_boxes if not weights[box]), boxes
    )
    candidate_blocks = [
        block for block in blocks if is_prose_candidate(block.box, block.text)
    ]
    candidate_stats = compute_box_stats(boxes, candidate_blocks)
    score_containers(boxes, candidate_blocks, candidate_stats, weights)
    best = find_best_container(boxes, candidate_stats)

    # Among containers with the same text the outermost wins, so wrappers may also be inside it.
    article_boxes = collect_subtrees([best], boxes)
    if all(
        block.box.tag in HEADING_TAGS
        for block in candidate_blocks
        if block.box in article_boxes
    ):
        return []
    wrappers = [
        box
        for box in article_boxes
        if candidate_stats[box].chars == candidate_stats[best].chars
    ]
    while best := best.parent:
        wrappers.append(best)
    return [box for box in wrappers if box.furniture]


def _is_advert_label(block: Block) -> bool:
    return block.box.tag in ("p", "div") and block.text.lower() in _ADVERT_LABELS


def _find_comment_headings(blocks: list[Block]) -> set[Box]:
    """Return the headings that introduce comment sections.

    A single word such as "Comments" is treated as a topic instead if it is the page headline, or
    if it is between two other headings of the same level and markup, like a chapter in a manual.
    """
    heading_texts = {box: text for box, text, _ in blocks if box.tag in HEADING_TAGS}
    matches = {
        box for box, text in heading_texts.items() if _COMMENTS_HEADING.fullmatch(text)
    }
    single_word_matches = {box for box in matches if heading_texts[box].isalpha()}
    if not single_word_matches:
        return matches

    heading_groups = defaultdict(list)
    for (box, _, _), next_block in pairwise(blocks):
        precedes_prose = next_block.link_chars <= MENU_LINK_DENSITY_THRESHOLD * len(
            next_block.text
        )
        if (
            box in heading_texts
            and precedes_prose
            and (box in single_word_matches or box not in matches)
        ):
            heading_groups[
                box.tag, box.classes, box.parent.classes, box.parent.parent
            ].append(box)
    chapter_headings = {box for group in heading_groups.values() for box in group[1:-1]}
    headline = next((box for box in heading_texts if box.tag == "h1"), None)
    return matches - (single_word_matches & {*chapter_headings, headline})


def _find_comment_sections(
    boxes: list[Box], blocks: list[Block], stats_by_box: Mapping[Box, BoxStats]
) -> Iterable[Box]:
    """Yield the boxes under a heading such as "3 comments", regardless of their markup.

    A heading that is a first child marks its whole parent. A heading that follows article text in
    the same parent marks its later siblings, up to the next heading of the same or a higher level.
    """
    headings = _find_comment_headings(blocks)
    parents_with_prose = set()
    active_heading_tags = {}
    for previous, box in pairwise(boxes if headings else ()):
        parent = box.parent
        if box in headings and previous is parent and parent is not boxes[0]:
            yield parent
        elif box in headings and parent in parents_with_prose:
            active_heading_tags[parent] = box.tag
        elif box.tag in HEADING_TAGS and box.tag <= active_heading_tags.get(parent, ""):
            del active_heading_tags[parent]
        if parent in active_heading_tags:
            yield box
        if (
            stats_by_box[box].has_sentence
            and box.tag not in HEADING_TAGS
            and not box.furniture
        ):
            parents_with_prose.add(parent)
