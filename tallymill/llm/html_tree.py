"""Parse possibly malformed HTML into a tree of block-level elements and their text blocks."""

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from tallymill.llm.html_names import (
    CALL_TO_ACTION,
    NameClassification,
    read_names,
    word_set,
)

# HTML elements grouped by their role in a page. All others are treated as inline.
HEADING_TAGS = word_set("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = word_set(
    "article aside center details dialog div footer form header main nav section td"
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | word_set(
        "address blockquote caption dd dl dt fieldset figcaption figure hgroup hr li menu ol p pre"
        " summary table tbody tfoot th thead tr ul"
    )
)
_PARAGRAPH_TAGS = CONTAINER_TAGS - {"td"} | {"body", "p"}
_TOPIC_NAMED_TAGS = word_set("blockquote figure pre section table td th tr")
_VOID_TAGS = word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_FORM_FIELD_TAGS = word_set("input select textarea")
_NON_FIELD_INPUT_TYPES = word_set("button checkbox hidden radio range")
_DOCUMENT_TAGS = word_set("html head body")
_NON_PROSE_TAGS = word_set(
    "aside audio button canvas datalist dialog footer iframe label menu nav noscript object select"
    " svg template video"
)
# Exceptions to _NON_PROSE_TAGS: a quotation's attribution and a checklist item's label.
_PROSE_PARENT_BY_TAG = {"footer": "blockquote", "label": "li"}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (word_set("a"), _BLOCK_TAGS),
    "li": (word_set("li"), word_set("ul ol menu")),
    "dt": (word_set("dt dd"), word_set("dl")),
    "dd": (word_set("dt dd"), word_set("dl")),
    "td": (word_set("td th"), word_set("table")),
    "th": (word_set("td th"), word_set("table")),
    "tr": (word_set("tr"), word_set("table")),
}

# ARIA roles of elements that are not part of the main content.
_BOILERPLATE_ROLES = word_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)

# Matches a comment, tag or declaration, any of which may be truncated at the end of the input.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# These elements contain raw text, which must not be parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_FRAGMENT_LINK = re.compile(r"#\w")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to truncate numeric entities: int() rejects strings with thousands of digits, and eight
# digits already exceed the maximum code point.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Box:
    """A block-level element and its classification.

    `furniture` marks boilerplate, `suspect` possible boilerplate and `content` main content.
    `asks` is set if the element has a form field or a call-to-action button such as "Subscribe".
    """

    tag: str
    parent: "Box | None" = None
    classes: str = ""
    naming: NameClassification = NameClassification()
    furniture: bool = False
    suspect: bool = False
    content: bool = False
    asks: bool = False


class Block(NamedTuple):
    """Whitespace-normalised text directly inside `box`; `link_chars` is its link text length."""

    box: Box
    text: str
    link_chars: int


def parse(html: str) -> tuple[list[Box], list[Block]]:
    """Return a page's boxes and blocks in document order, skipping hidden and non-prose elements.

    The first box is the root. Parsing is iterative, so there is no limit on nesting depth.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        is_self_closing = (
            markup[0].endswith("/>") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if markup["end"]:
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not is_self_closing:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag and (tag in _VOID_TAGS or not is_self_closing):
            attr_matches = _ATTRIBUTE.findall(markup["attributes"])
            builder.start_tag(
                tag, {name.lower(): "".join(value) for name, *value in attr_matches}
            )
    builder.add_text(html[position:])
    builder.finish()
    return builder.boxes, builder.blocks


class _OpenElement(NamedTuple):
    tag: str
    box: Box
    in_link: bool = False
    skipped: bool = False
    doubted: bool = False


class _TreeBuilder:
    """Maintains the stack of open elements and infers omitted end tags."""

    def __init__(self) -> None:
        self.boxes, self.blocks = [Box("body")], []
        self._open = [_OpenElement("body", self.boxes[0])]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._link_chars = 0
        self._has_undoubted_text = False
        self._after_break = False

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._line_break()
        elif (
            tag in _FORM_FIELD_TAGS
            and attributes.get("type", "").lower() not in _NON_FIELD_INPUT_TYPES
        ):
            self._open[-1].box.asks |= not self._open[-1].skipped
        if tag in _IMPLIED_END_TAGS:
            self._end_element(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._end_element({"p"}, _NON_PROSE_TAGS)
            self._end_block()
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._start_element(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_element(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        elif tag in _NON_PROSE_TAGS or tag == "a":
            self._end_element({tag})
        elif depth := self._depth_of({tag}):
            # A misnested </b> must not close block elements opened after its <b>.
            if self._open[depth].box is self._open[-1].box:
                self._end_element({tag})

    def add_text(self, raw_text: str) -> None:
        current = self._open[-1]
        if raw_text and not current.skipped:
            self._parts.append(
                text := unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw_text))
            )
            self._after_break &= text.isspace()
            self._has_undoubted_text |= not (current.doubted or text.isspace())
            if current.in_link:
                self._link_chars += len(" ".join(text.split()))
        elif raw_text and (button_depth := self._depth_of({"button"})):
            if (
                CALL_TO_ACTION.search(raw_text)
                and not self._open[button_depth - 1].skipped
            ):
                current.box.asks = True

    def finish(self) -> None:
        while self._open[-1].skipped:
            self._open.pop()
        self._end_block()

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent, box = self._open[-1], self._open[-1].box
        classification = _classify_element_names(tag, attributes)
        skipped = parent.skipped or not _may_be_prose(tag, attributes, box)
        is_suspect = False
        if tag in _BLOCK_TAGS and not skipped:
            box = self._new_box(tag, attributes.get("class", ""), classification)
            box.furniture |= attributes.get("aria-hidden") == "true"
        # Exempt code, since syntax highlighters emit spans with classes such as "comment".
        elif (
            classification.furniture
            and tag != "a"
            and not self._depth_of({"pre", "code"})
        ):
            # Unless the name clearly marks boilerplate, drop the text only if it is a whole paragraph.
            skipped = skipped or classification.blatant
            is_suspect = box.tag in _PARAGRAPH_TAGS
        self._depths.setdefault(tag, []).append(len(self._open))
        in_link = parent.in_link or (
            tag == "a" and _is_navigation_link(attributes, box)
        )
        self._open.append(
            _OpenElement(tag, box, in_link, skipped, parent.doubted or is_suspect)
        )

    def _new_box(
        self, tag: str, classes: str, classification: NameClassification
    ) -> Box:
        is_content = tag in ("article", "main") or classification.content
        is_boilerplate = tag == "form" or classification.furniture
        if tag == "header" or classification.header:
            is_boilerplate |= not is_content and not self._depth_of({"article", "main"})
        parent = self._open[-1].box
        is_suspect = classification.suspect and not is_boilerplate
        self.boxes.append(
            Box(
                tag,
                parent,
                classes,
                classification,
                is_boilerplate,
                is_suspect,
                is_content,
            )
        )
        return self.boxes[-1]

    def _end_element(
        self, tags: set[str], boundary_tags: frozenset[str] = frozenset()
    ) -> None:
        """Close the innermost open element in `tags`, unless a boundary tag is open inside it."""
        depth = self._depth_of(tags)
        if depth and (
            depth == len(self._open) - 1 or depth > self._depth_of(boundary_tags)
        ):
            while len(self._open) > depth:
                if self._open[-1].tag in _BLOCK_TAGS:
                    self._end_block()
                self._depths[self._open.pop().tag].pop()

    def _depth_of(self, tags: set[str]) -> int:
        """Return the stack index of the innermost open element in `tags`, or 0 if none is open."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _line_break(self) -> None:
        """Treat a single <br> as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_block()
        self.add_text(" ")
        self._after_break = not self._open[-1].skipped

    def _end_block(self) -> None:
        if self._parts and not self._open[-1].skipped:
            if self._has_undoubted_text and (
                text := " ".join("".join(self._parts).split())
            ):
                self.blocks.append(Block(self._open[-1].box, text, self._link_chars))
            self._parts, self._link_chars, self._has_undoubted_text = [], 0, False


def _classify_element_names(tag: str, attributes: dict[str, str]) -> NameClassification:
    # Ignore heading ids such as "side-effects": they reflect the heading's text, not its role.
    element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
    classes = f"{attributes.get('class', '')} {attributes.get('itemprop', '')}"
    return read_names(classes, element_id, tag in _TOPIC_NAMED_TAGS)


def _is_navigation_link(attributes: dict[str, str], parent_box: Box) -> bool:
    """Return whether an <a> has an href, excluding fragment links (permalinks) in headings."""
    href = attributes.get("href")
    return href is not None and not (
        parent_box.tag in HEADING_TAGS and _FRAGMENT_LINK.match(href)
    )


def _may_be_prose(tag: str, attributes: dict[str, str], parent_box: Box) -> bool:
    if _is_hidden(tag, attributes):
        return False
    if tag == "button":
        return parent_box.tag in HEADING_TAGS and "aria-expanded" in attributes
    return tag not in _NON_PROSE_TAGS or _PROSE_PARENT_BY_TAG.get(tag) == parent_box.tag


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return bool(
        "hidden" in attributes
        # Exempt div and main: the page wrapper is marked aria-hidden while a dialog is open.
        or (attributes.get("aria-hidden") == "true" and tag not in ("div", "main"))
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
