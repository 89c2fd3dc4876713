"""Parse a web page into a sequence of leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from orderflow.llm.element_names import CAPTION_PATTERN, HEADING_TAGS, Hint, read_tag

# HTML tags grouped by how they are parsed.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = (
    "audio canvas datalist iframe noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)
NESTABLE_SKIPPED_TAGS = ("object", "svg", "template")
# Open elements that each start tag implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Cues that give an inline element its own block: INLINE_CUES anywhere, LOOSE_CUES only between paragraphs.
INLINE_CUES = ("advert", "hidden")
LOOSE_CUES = ("menu", "meta", "notice", "side")
SECTION_TAGS = frozenset({"", *"article body div main section".split()})
CAPTION_TAGS = HEADING_TAGS - {"h1"}

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]++|=)*+)>?|[!?/][^>]*+>?)""",
    re.DOTALL,
)
SKIPPED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in SKIPPED_TAGS
}
SKIPPED_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in SKIPPED_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's blocks from index `start` to `end` (exclusive).

    `kind` is its effective tag. `marks` holds the kinds and cues of the element and its ancestors. Among those
    elements, `cue` is the nearest cue, `hinted` the nearest one with a `hint`, and `article` the nearest article.
    """

    tag: str
    kind: str
    parent: "Element | None"
    marks: frozenset[str]
    cue: str
    label: bool
    start: int = 0
    end: int = 0
    hint: Hint | None = None
    hinted: "Element | None" = None
    article: "Element | None" = None


@dataclass(slots=True)
class Block:
    text: str
    linked_share: float
    element: Element


def leaf_blocks(html: str) -> list[Block]:
    """Return the page's visible blocks in order, with HTML entities decoded and whitespace collapsed.

    Accepts any string: end tags may be missing or unmatched, and an unterminated tag consumes the remaining input.
    """
    parser, position = _BlockParser(), 0
    while match := MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        closing_slash = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3]
        if closing_slash:
            parser.close(tag)
        elif tag in SKIPPED_END_TAG_PATTERNS:
            # Only treat a trailing slash as self-closing if no matching end tag follows.
            if (
                not attributes.endswith("/")
                or SKIPPED_TAG_PATTERNS[tag].search(html, position)[1]
            ):
                position = _find_skipped_element_end(html, position, tag)
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _BlockParser:
    """Tracks open block-level elements. Inline elements only split a block if they are separate from its text."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.element = Element("", "", None, frozenset(), "none", False)
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.in_link = False
        self.linked = 0
        self.has_text = False

    def add_text(self, text: str) -> None:
        if text:
            self.parts.append(unescape(text))
            length = len(self.parts[-1].strip())
            self.linked += self.in_link * length
            self.has_text |= length > 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in BLOCK_TAGS:
            self.end_block()
            while self.element.tag == "p" or self.element.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            if tag not in VOID_TAGS:
                self._enter(tag, attributes)
        elif self.open_tags[tag] or self._stands_apart(tag, attributes):
            self.end_block()
            self._enter(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS or self.open_tags[tag]:
            self.end_block()
            target_depth = self.open_tags[tag] - 1
            while self.open_tags[tag] > max(target_depth, 0):
                self._leave()

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self._heed_caption(text)
            self.blocks.append(
                Block(text, min(self.linked / len(text), 1), self.element)
            )
        self.parts, self.linked, self.has_text = [], 0, False

    def finish(self) -> list[Block]:
        self.end_block()
        while self.element:
            self._leave()
        return self.blocks

    def _heed_caption(self, text: str) -> None:
        current = self.element
        parent = self.element.parent
        is_section_heading = (
            current.tag in CAPTION_TAGS
            and parent.tag in ("div", "section")
            and parent.start == len(self.blocks)
        )
        if is_section_heading and (
            caption := CAPTION_PATTERN.fullmatch(text.removesuffix(":"))
        ):
            for element in (current, parent):
                element.cue = caption.lastgroup
                element.marks = _extend_markers(
                    element.marks, element.kind, element.cue
                )

    def _stands_apart(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element needs its own block, e.g. a form label or a `cookie-banner`."""
        if tag in VOID_TAGS or attributes.endswith("/"):
            return False
        cue = read_tag(tag, attributes).cue
        if (
            cue in LOOSE_CUES
            and self.element.tag in SECTION_TAGS
            and not (self.has_text or self.open_tags["pre"])
        ):
            return True
        return cue is not None if "-" in tag else tag == "label" or cue in INLINE_CUES

    def _enter(self, tag: str, attributes: str) -> None:
        parent, (kind, cue, hint, label) = self.element, read_tag(tag, attributes)
        # A footer inside a quotation is an attribution, so treat it as a paragraph.
        kind = (
            "p" if kind == "footer" and parent.tag in ("blockquote", "figure") else kind
        )
        marks = _extend_markers(parent.marks, kind, cue)
        label = parent.label if label is None else label
        self.element = Element(
            tag,
            kind,
            parent,
            marks,
            cue or parent.cue,
            label,
            start=len(self.blocks),
            hint=hint,
        )
        self.element.hinted = self.element if hint else parent.hinted
        self.element.article = self.element if kind == "article" else parent.article
        self.open_tags[tag] += 1

    def _leave(self) -> None:
        self.open_tags[self.element.tag] -= 1
        self.element.end = len(self.blocks)
        self.element, self.in_link = self.element.parent, False


@lru_cache(maxsize=4096)
def _extend_markers(marks: frozenset[str], tag: str, cue: str | None) -> frozenset[str]:
    return marks | {tag, f"cue:{cue}"} if cue else marks | {tag}


def _find_skipped_element_end(html: str, position: int, tag: str) -> int:
    """Return the end offset of the element whose content starts at `position`, or the page length if unclosed."""
    if tag not in NESTABLE_SKIPPED_TAGS:
        return SKIPPED_END_TAG_PATTERNS[tag].search(html, position).end()
    depth = 1
    for match in SKIPPED_TAG_PATTERNS[tag].finditer(html, position):
        depth += -1 if match[1] else not match[0].endswith("/>")
        if not depth:
            break
    return match.end()
