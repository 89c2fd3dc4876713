"""Block features that need page-level context: article membership and thread membership.

Throughout, `prose_lengths` holds each block's prose character count. All functions are linear in the block count.
"""

import re
from collections import Counter, defaultdict
from itertools import accumulate

from orderflow.llm.element_names import WORD_TO_CUE, HEADING_TAGS
from orderflow.llm.html_blocks import Block, Element

# A class/id name covering this fraction of a page is a wrapper and does not distinguish between regions.
WRAPPER_COVERAGE_THRESHOLD = 0.7
SENTENCE_ENDS = ".!?。"
# Maximum length in characters of a card's opening line, and its maximum depth below the card element.
OPENING_LENGTH, CARD_LEVELS = 60, 4
CARD_TAGS = frozenset("article div li section".split())
# Matches a name followed by a time of day, or typical comment byline wording.
BYLINE_PATTERN = re.compile(r"^\W*[^\W\d]{2}.*\d:\d\d|\b(?:ago|says|wrote)\b")


def classify_article_membership(
    blocks: list[Block], prose_lengths: list[float]
) -> list[str]:
    """Label each block by its article: `own` (the main one), `nested` (within it), `other`, or `outside` any.

    The main article is the titled article with the most prose, falling back to one that contains over half of
    the page's prose. If there is no such article, all blocks are labelled `none`.
    """
    prose_by_article = Counter()
    for block, prose_length in zip(blocks, prose_lengths):
        prose_by_article[block.element.article] += prose_length * (
            block.element.tag not in HEADING_TAGS
        )
    titled_articles = [
        block.element.article for block in blocks if block.element.tag == "h1"
    ]
    candidates = [
        article for article in titled_articles if article and prose_by_article[article]
    ]
    half_total = sum(prose_lengths) / 2
    candidates = candidates or [
        article
        for article in prose_by_article
        if article and prose_by_article[article] > half_total
    ]
    if not candidates:
        return ["none"] * len(blocks)
    main_article = max(candidates, key=prose_by_article.get)

    def classify_article(article: Element | None) -> str:
        if article is None or article is main_article:
            return "own" if article else "outside"
        return (
            "nested"
            if main_article.start <= article.start and article.end <= main_article.end
            else "other"
        )

    return [classify_article(block.element.article) for block in blocks]


def classify_card_openings(blocks: list[Block]) -> list[str]:
    """Label each block by its card's opening line: `signed`, `linked` or `plain`, or `none` if it is not in a card.

    Cards are sibling elements that each begin with a short line, such as the author line of a comment.
    """
    sibling_groups: dict[tuple, list[Element]] = defaultdict(list)
    for block_index, block in enumerate(blocks):
        if (opening := _classify_opening(block)) and (
            card := _find_card_starting_at(block.element, block_index)
        ):
            sibling_groups[opening, card.parent, card.tag].append(card)

    openings = ["none"] * len(blocks)
    for label in ("plain", "linked", "signed"):
        cards = [
            card
            for (opening, *_), group in sibling_groups.items()
            if opening == label and len(group) > 1
            for card in group
        ]
        depth_deltas = Counter(card.start for card in cards)
        depth_deltas.subtract(card.end for card in cards)
        if depth_deltas:
            depths = accumulate(
                depth_deltas[block_index] for block_index in range(len(blocks))
            )
            openings = [
                label if depth else opening for depth, opening in zip(depths, openings)
            ]
    return openings


def find_wrapper_words(blocks: list[Block], prose_lengths: list[float]) -> set[str]:
    """Return the hint words that carry no signal on this page because a page builder wraps every region in them.

    A wrapper word appears on multiple elements that together contain most of the prose, plus either the title
    or, for `side` cues, all sentences.
    """
    prose_by_word = Counter()
    elements_by_word = defaultdict(set)
    title_hints = set()
    sentence_hints = set()
    for block, prose_length in zip(blocks, prose_lengths):
        hinted_element = block.element.hinted
        word = hinted_element.hint.word if hinted_element else None
        prose_by_word[word] += prose_length
        elements_by_word[word].add(hinted_element)
        if prose_length and block.element.tag == "h1":
            title_hints.add(word)
        elif (
            prose_length > OPENING_LENGTH
            or prose_length
            and block.text[-1] in SENTENCE_ENDS
        ):
            sentence_hints.add(word)
    return {
        word
        for word in prose_by_word.keys() - {None}
        if len(elements_by_word[word]) > 1
        and prose_by_word[word] >= WRAPPER_COVERAGE_THRESHOLD * prose_by_word.total()
        and (
            word in title_hints
            or sentence_hints == {word}
            and WORD_TO_CUE[word] == "side"
        )
    }


def _classify_opening(block: Block) -> str | None:
    if (
        len(block.text) > OPENING_LENGTH
        or block.text[-1] in SENTENCE_ENDS
        or block.element.tag in HEADING_TAGS
    ):
        return None
    return (
        "signed"
        if BYLINE_PATTERN.search(block.text)
        else "linked" if block.linked_share else "plain"
    )


def _find_card_starting_at(element: Element, block_index: int) -> Element | None:
    """Find the smallest multi-block element starting at `block_index`, including wrappers with the same span."""
    card = None
    for _ in range(CARD_LEVELS + 1):
        if (
            element is None
            or element.start != block_index
            or card
            and element.end > card.end
        ):
            break
        if element.end > block_index + 1:
            card = element
        element = element.parent
    return card if card and card.tag in CARD_TAGS else None
