"""Extract the main text of web pages by scoring their HTML trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestor
containers with a lower weight at each level. A container's score is discounted by its link
density. The article consists of the best container and any siblings that continue it.
Pages are processed independently, so no shuffle is needed.
"""

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import with_arrow_column
from tallymill.llm.columns import text_or_empty
from tallymill.llm.html_furniture import (
    MENU_LINK_DENSITY_THRESHOLD,
    NAME_TRUST,
    remove_boilerplate,
)
from tallymill.llm.html_scores import (
    CHARS_PER_POINT,
    BoxStats,
    score_containers,
    find_best_container,
    compute_box_stats,
    collect_subtrees,
)
from tallymill.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, Block, Box, parse

# Minimum fraction of the article's score that a sibling's own paragraphs must reach for it to be
# included: the first value applies if it has the same markup, and the second otherwise.
ALIKE_SIBLING_SHARE = 0.2
OTHER_SIBLING_SHARE = 0.5
# Link density above which a sibling is not treated as prose.
SIBLING_LINK_DENSITY_THRESHOLD = 0.25

_LIST_AND_TABLE_TAGS = {"ul", "ol", "dl", "table"}
_MENU_TAGS = CONTAINER_TAGS - {"td"} | _LIST_AND_TABLE_TAGS | {"body"}


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a `text` column with the `main_text` of the full `html`, or "" where `html` is null.

    Every row, including duplicates, is kept and processed independently, and empty input produces
    empty output. An existing `text` column is overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return with_arrow_column(
        pages_df, "text", "string", extract_batch, text_or_empty("html")
    )


def main_text(html: str) -> str:
    """Return the article's blocks in document order, separated by blank lines, or "" if none.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments
    are removed. HTML entities are decoded, and whitespace runs in a block collapse to one space.
    Ties between containers go to the first in document order.
    """
    boxes, blocks = parse(html)
    blocks = remove_boilerplate(boxes, _ignore_data_table_links(blocks))
    stats_by_box = compute_box_stats(boxes, blocks)
    suspect_boxes = [
        box for box in boxes if box.suspect and not stats_by_box[box].has_title
    ]
    score_containers(
        boxes, blocks, stats_by_box, dict.fromkeys(suspect_boxes, NAME_TRUST)
    )
    best = find_best_container(boxes, stats_by_box)
    article_boxes = collect_subtrees(
        _expand_to_siblings(best, boxes, stats_by_box), boxes
    )
    inline_boilerplate = (
        box
        for box in article_boxes
        if _is_inline_boilerplate(box, stats_by_box[box], stats_by_box[best])
    )
    content_boxes = article_boxes - collect_subtrees(inline_boilerplate, boxes)
    return "\n\n".join(block.text for block in blocks if block.box in content_boxes)


def _ignore_data_table_links(blocks: list[Block]) -> list[Block]:
    """Treat a table's links as plain text if they are next to data cells or under column headers."""
    cells = [block for block in blocks if block.box.tag in ("td", "th")]
    rows_with_links = {block.box.parent for block in cells if block.link_chars}
    if not rows_with_links:
        return blocks

    def get_parent_table(row: Box) -> Box | None:
        in_row_group = row.parent and row.parent.tag in ("thead", "tbody", "tfoot")
        return row.parent.parent if in_row_group else row.parent

    text_cells = [
        box
        for box, text, link_chars in cells
        if not link_chars and any(map(str.isalnum, text))
    ]
    data_row_counts = Counter(
        map(
            get_parent_table,
            rows_with_links.intersection(box.parent for box in text_cells),
        )
    )
    data_tables = {
        table for table, row_count in data_row_counts.items() if row_count > 1
    }
    data_tables.update(
        get_parent_table(box.parent) for box in text_cells if box.tag == "th"
    )
    data_cells = {
        block.box
        for block in cells
        if get_parent_table(block.box.parent) in data_tables
    }
    return [
        block._replace(link_chars=0) if block.box in data_cells else block
        for block in blocks
    ]


def _expand_to_siblings(
    best: Box, boxes: list[Box], stats_by_box: Mapping[Box, BoxStats]
) -> list[Box]:
    """Return `best` plus any preceding headline, sibling prose and supporting content in between."""
    siblings = [box for box in boxes if box.parent is best.parent]
    preceding_siblings = set(siblings[: siblings.index(best)])
    has_headline = any(stats_by_box[box].has_title for box in preceding_siblings)

    def continues_article(box: Box) -> bool:
        stats = stats_by_box[box]
        if stats.link_density > SIBLING_LINK_DENSITY_THRESHOLD:
            return False
        if box.tag in HEADING_TAGS or stats.has_title:
            return box in preceding_siblings and not stats_by_box[best].has_title
        if box.tag not in CONTAINER_TAGS:
            is_listing = (
                box.tag in _LIST_AND_TABLE_TAGS or box.tag == "pre"
            ) and box.parent.content
            return (
                (stats.has_sentence or is_listing)
                and stats.chars > 0
                and best.tag != "article"
            )
        # Sibling sections belong to the same article if none of them contains the headline.
        is_article_part = box.tag == best.tag and not (
            best.content or stats_by_box[best].has_title
        )
        if (
            is_article_part
            and box.tag == "section"
            and (box.parent.content or has_headline)
        ):
            return True
        if box.suspect:
            return is_article_part and (box.tag == "section" or box.parent.content)
        has_same_markup = (box.tag, box.classes) == (best.tag, best.classes)
        if has_same_markup and box.classes:
            return True
        min_score_ratio = (
            ALIKE_SIBLING_SHARE if has_same_markup else OTHER_SIBLING_SHARE
        )
        meets_min_score = (
            stats.own_points >= min_score_ratio * stats_by_box[best].points
        )
        meets_min_length = stats.chars >= 2 * CHARS_PER_POINT
        return (
            meets_min_score
            and meets_min_length
            and (has_same_markup or best.tag != "article")
        )

    def is_supporting_content(box: Box) -> bool:
        """Return whether the box is a subheading, listing or similar, or the lead under a headline."""
        stats = stats_by_box[box]
        is_lead = (
            has_headline
            and box in preceding_siblings
            and box.parent.content
            and stats.has_sentence
        )
        is_plain_text = (
            stats.link_density <= SIBLING_LINK_DENSITY_THRESHOLD and not box.suspect
        )
        return is_plain_text and (box.tag not in CONTAINER_TAGS or is_lead)

    article_indices = [
        index
        for index, box in enumerate(siblings)
        if box is best or continues_article(box)
    ]
    intervening_siblings = siblings[article_indices[0] + 1 : article_indices[-1]]
    return [
        *(siblings[index] for index in article_indices),
        *filter(is_supporting_content, intervening_siblings),
    ]


def _is_inline_boilerplate(box: Box, stats: BoxStats, article_stats: BoxStats) -> bool:
    """Return whether an article box is a menu, call to action or top-level suspected boilerplate."""
    is_top_level_suspect = box.suspect and box.parent.tag == "body"
    is_minor = (
        2 * stats.chars < article_stats.chars
        and not stats.has_title
        and box.tag != "section"
    )
    is_headline = stats.has_title and not stats.paragraphs
    is_menu = stats.link_density > MENU_LINK_DENSITY_THRESHOLD and not is_headline
    return box.tag in _MENU_TAGS and (
        is_menu or (is_minor and (stats.is_appeal or is_top_level_suspect))
    )
