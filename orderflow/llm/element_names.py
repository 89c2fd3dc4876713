"""Classify an HTML element's role in the page from its attributes."""

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

# Labelled pages use this attribute to mark an element as `main` or not (any other value). It is never a feature.
LABEL_ATTRIBUTE, MAIN = "data-label", "main"

# Attributes that name an element. All except id can be shared between elements, and are weighted like a class.
NAMING_ATTRIBUTES = ("class", "role", "id", "itemprop", "data-component", "data-testid")
# The equivalent HTML tag for each ARIA role.
ROLE_TO_TAG = {
    "alertdialog": "dialog",
    "article": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "dialog",
    "form": "form",
    "main": "main",
    "navigation": "nav",
    "search": "form",
}
# Keywords in element names, grouped by the role they indicate: English first, then German, French and Spanish.
CUES = {
    "content": "article articlebody body content entry main post prose story text inhalt contenu contenido",
    "advert": "ad ads adsbygoogle adsense advert advertisement advertising adverts banner promo sponsor sponsored "
    "anzeige werbung publicite publicidad",
    "comment": "comment commentlist comments discussion disqus replies reply respond responses "
    "kommentar kommentare commentaire commentaires comentario comentarios",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "header": "brand hdr logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navi navigation pager pagination toc",
    "meta": "byline meta share sharing social tags",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice popup signup subscribe",
    "side": "aside complementary popular rail recommended related side sidebar teaser trending widget widgets",
}
WORD_TO_CUE = {word: cue for cue, words in CUES.items() for word in words.split()}
# Some classes describe the page (`has-sidebar`) or its topic (`category-social`) rather than the element.
STATE_WORDS = {"has", "no", "with", "without"}
TOPIC_PREFIXES = {"cat", "category", "tag", "topic"}
# Words describing an element's position or shape. A name made up only of these and cue words identifies a role.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons col column container form global inner item items left link links list "
    "page posts primary right secondary section site slot thread top unit wrap wrapper".split()
)
# Cue words also common in headings. Sites generate ids from headings, so an id of just one of these is ambiguous.
TOPICAL_WORDS = frozenset(
    "advertising alert brand consent cookie cookies copyright discussion foot legal logo meta notice popular rail "
    "recommended related responses share sharing side social sponsor tags trending".split()
)
# Headings and ARIA labels that assign a cue to the element they belong to.
CAPTION_PATTERN = re.compile(
    r"(?P<comment>(?:\d+ |reader |user )?(?:comments?|responses|replies|kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?|leave a (?:comment|reply))"
    r"|(?P<side>related (?:articles|posts|stories)|most (?:read|popular)|you m(?:ay|ight) also like)"
    r"|(?P<advert>advertisement|sponsored(?: content| links)?|anzeige|publicité|publicidad)",
    re.IGNORECASE,
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Common CSS classes that hide an element, and responsive classes that show it again on wider screens.
HIDDEN_CLASSES = frozenset(
    "d-none hidden screen-reader-text skip-link sr-only visually-hidden visuallyhidden".split()
)
VISIBLE_CLASS_PATTERN = re.compile(r"(?:\w+:|d-\w+-)(?:block|flex|grid|inline|table)")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
HEADER_NAME_PATTERN = re.compile(
    r"(?i)(?:(?:global|site|top)[-_]?)?header(?:[-_](?:container|outer|wrap|wrapper))?"
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Hint(NamedTuple):
    """A cue `word` in a name that may as well mean something else, as in `id="related-work"`."""

    word: str
    attribute: str
    is_whole_name: bool


class ElementClassification(NamedTuple):
    """An element's effective tag (`kind`), cue, hint and label. A hint is only set if the cue is None or `content`."""

    kind: str
    cue: str | None
    hint: Hint | None
    label: bool | None


@lru_cache(maxsize=4096)
def read_tag(tag: str, attributes: str) -> ElementClassification:
    """Parse and classify a start tag. Names on `html` and `body` are ignored because they describe the whole page."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    label = attrs[LABEL_ATTRIBUTE] == MAIN if LABEL_ATTRIBUTE in attrs else None
    if tag in ("html", "body"):
        return ElementClassification(tag, None, None, label)
    return ElementClassification(
        _resolve_element_kind(tag, attrs), *_find_cue_and_hint(tag, attrs), label
    )


def _resolve_element_kind(tag: str, attrs: Mapping[str, str]) -> str:
    if tag not in ("div", "section"):
        return tag
    if role_tag := ROLE_TO_TAG.get(attrs.get("role", "").lower()):
        return role_tag
    return (
        "header"
        if any(
            HEADER_NAME_PATTERN.fullmatch(name)
            for _, name in _iter_element_names(tag, attrs)
        )
        else tag
    )


def _find_cue_and_hint(
    tag: str, attrs: Mapping[str, str]
) -> tuple[str | None, Hint | None]:
    if _is_hidden(attrs):
        return "hidden", None
    if caption := CAPTION_PATTERN.fullmatch(attrs.get("aria-label", "")):
        return caption.lastgroup, None
    content_cue, hints = None, []
    for attribute, name in _iter_element_names(tag, attrs):
        words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
        if not STATE_WORDS.isdisjoint(words) or not TOPIC_PREFIXES.isdisjoint(
            words[:1]
        ):
            continue
        boilerplate_words = [
            word for word in words if WORD_TO_CUE.get(word, "content") != "content"
        ]
        is_role = attribute == "tag" or all(
            word in WORD_TO_CUE or word in LAYOUT_WORDS for word in words
        )
        is_anchor = attribute == "id" and (
            tag in HEADING_TAGS or "-".join(words) in TOPICAL_WORDS
        )
        if boilerplate_words and is_role and not is_anchor:
            return WORD_TO_CUE[boilerplate_words[0]], None
        hints += [
            Hint(word, "id" if attribute == "id" else "class", is_role)
            for word in boilerplate_words
        ]
        content_cue = (
            "content"
            if not boilerplate_words and not WORD_TO_CUE.keys().isdisjoint(words)
            else content_cue
        )
    return content_cue, next(iter(hints), None)


def _iter_element_names(
    tag: str, attrs: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    """Yield an element's (attribute, name) pairs. A custom element's tag also counts as a name."""
    yield from (
        (attribute, name)
        for attribute in NAMING_ATTRIBUTES
        for name in attrs.get(attribute, "").split()
    )
    if "-" in tag:
        yield "tag", tag


def _is_hidden(attrs: Mapping[str, str]) -> bool:
    classes = attrs.get("class", "")
    hidden_by_class = not HIDDEN_CLASSES.isdisjoint(
        classes.split()
    ) and not VISIBLE_CLASS_PATTERN.search(classes)
    return (
        hidden_by_class
        or "hidden" in attrs
        or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
