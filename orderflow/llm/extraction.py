"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Block features cover ancestor tags and names, text shape, the container's share of the page's prose,
and location: in the title's section, in the primary article or another one, or in a run of similar
cards such as comments. The CRF learns that blocks in the same container tend to share a label, so a
short line in an article is kept and a long one in a sidebar is dropped. Ambiguous names (hints) are
weighted by their element's location and content, because the training pages also use such names on
articles and their sections.
"""

from collections import Counter
from functools import lru_cache
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from orderflow.llm.arrays import decode_strings
from orderflow.llm.crf import Chains, CrfModel, Position, fit_crf
from orderflow.llm.element_names import CUES, LABEL_ATTRIBUTE, TOPICAL_WORDS
from orderflow.llm.html_blocks import CAPTION_TAGS, Block, Element, leaf_blocks
from orderflow.llm.page_layouts import labelled_page
from orderflow.llm.page_outline import (
    SENTENCE_ENDS,
    WRAPPER_COVERAGE_THRESHOLD,
    classify_article_membership,
    classify_card_openings,
    find_wrapper_words,
)
from orderflow.llm.samples import sample_rows
from orderflow.llm.tasks import (
    Columns,
    add_columns,
    repartition_small_input,
    map_chunks,
)

TRANSITION_TYPES = SAME_CONTAINER, OTHER_CONTAINER, OTHER_PART = range(3)
CONTAINER_TAGS = frozenset(
    {
        "",
        *"article aside body center div footer form header main nav section td".split(),
    }
)
# Maximum number of ancestor levels to search for a block's container.
CONTAINER_LEVELS = 4
BOILERPLATE_MARKERS = frozenset(
    "aside button dialog footer form label nav cue:hidden".split()
    + [f"cue:{cue}" for cue in CUES if cue != "content"]
)
CONTENT_MARKERS = frozenset({"article", "main", "cue:content"})
WRAPPER_MARKERS = frozenset({"form", "cue:side"})
LINK_DENSITY_THRESHOLD = 0.2
# A title's section is its nearest ancestor with at least this fraction of the page's prose after the title.
TITLE_SECTION_RATIO = 0.15
# Longer pages are split into chains of this length for training. The sample limit counts chains, not pages.
TRAINING_BLOCKS = 200
EXAMPLES_SCHEMA = (
    "chain array<struct<features: array<string>, joint: int, label: boolean>>"
)


def generate_layout_pages(spark: SparkSession, count: int = 1_500) -> DataFrame:
    """Generate an `html` column of synthetic labelled pages in common layouts."""
    seeds = spark.range(count, numPartitions=count // 250 + 1)
    return map_chunks(
        seeds,
        lambda chunk: {"html": list(map(labelled_page, chunk["id"].to_pylist()))},
        "html string",
    )


def train_extractor(pages: DataFrame, max_chains: int = 2_000) -> CrfModel:
    """Fit the CRF on the labelled pages in the `html` column, sampling at most `max_chains` chains.

    Labels come from `data-label` attributes: `main` on elements containing the main text, and any other
    value on descendants to exclude. A page without them is used only if its markup is unambiguous:
    one `article` contains the title, most of the prose, and no element whose name suggests boilerplate.
    """

    def build_examples(chunk: pa.RecordBatch) -> Columns:
        chains = []
        for html in decode_strings(chunk["html"]):
            blocks = leaf_blocks(html)
            labels = (
                [block.element.label for block in blocks]
                if LABEL_ATTRIBUTE in html
                else _infer_labels_from_markup(blocks)
            )
            chain = [
                (*position, label)
                for position, label in zip(describe_blocks(blocks), labels)
            ]
            chains += [
                chain[start : start + TRAINING_BLOCKS]
                for start in range(0, len(chain), TRAINING_BLOCKS)
            ]
        return {"chain": chains}

    examples_df = map_chunks(pages.select("html"), build_examples, EXAMPLES_SCHEMA)
    sample = (
        examples_df.orderBy(xxhash64("chain"))
        .limit(max_chains)
        .toArrow()["chain"]
        .to_pylist()
    )
    chains = Chains.of(
        [(tuple(block["features"]), block["joint"]) for block in chain]
        for chain in sample
    )
    labels = np.array([block["label"] for chain in sample for block in chain], np.int64)
    return fit_crf(chains, labels, len(TRANSITION_TYPES))


def bootstrap_extractor(pages: DataFrame, sample_size: int = 300) -> CrfModel:
    """Train a CRF for an unlabelled crawl on synthetic layouts plus at most `sample_size` crawled pages."""
    sample_df = sample_rows(pages.select("html").dropna(), sample_size)
    return train_extractor(generate_layout_pages(pages.sparkSession).union(sample_df))


def extract_main_text(pages: DataFrame, model: CrfModel) -> DataFrame:
    """Add a `text` column with the main blocks of the full `html`, in page order and joined by single spaces.

    The text is empty if `html` is null or has no main content. Rows are processed independently. Other
    columns are preserved, except that an existing `text` column is replaced.
    """

    def extract(html_column: pa.Array) -> Columns:
        return {"text": predict_main_texts(decode_strings(html_column), model)}

    return add_columns(repartition_small_input(pages), "html", extract, "text string")


def predict_main_texts(pages: list[str], model: CrfModel) -> list[str]:
    """Return, for each page, the text of the blocks that Viterbi decoding labels as main content."""
    blocks_by_page = list(map(leaf_blocks, pages))
    chains = Chains.of(map(describe_blocks, blocks_by_page))
    labels = model.viterbi(chains).tolist()
    return [
        " ".join(block.text for block in compress(blocks, labels[start:end]))
        for blocks, (start, end) in zip(
            blocks_by_page, pairwise(chains.bounds.tolist())
        )
    ]


def describe_blocks(blocks: list[Block]) -> list[Position]:
    """Return each block's features and transition type: whether it shares the previous block's container or part."""
    containers = [_find_container(block.element) for block in blocks]
    prose_chars = Counter()
    link_chars = Counter()
    wrapper_marks = _find_wrapper_markers(blocks)
    prose_lengths = [_prose_length(block, wrapper_marks) for block in blocks]
    for block, prose_length, container in zip(blocks, prose_lengths, containers):
        prose_chars[container] += prose_length
        link_chars[container] += len(block.text) * block.linked_share
    title_section = _find_title_section_blocks(blocks, prose_lengths)
    candidates = (containers[i] for i in title_section if prose_lengths[i])
    total_prose = prose_chars.total() or 1
    main_container = max(candidates, key=prose_chars.get, default=None)
    # Only trust the page's content markers if they also apply to the container with the most prose.
    content_marks = (
        main_container.marks & CONTENT_MARKERS if main_container else frozenset()
    )

    hinted = {block.element.hinted for block in blocks} - {None}
    prefix_sums, wrapper_words = (
        (_cumulative_lengths(blocks), find_wrapper_words(blocks, prose_lengths))
        if hinted
        else (None, ())
    )
    informative = (
        element for element in hinted if element.hint.word not in wrapper_words
    )
    hints = {
        element: _hint_features(
            element, blocks, prefix_sums, title_section, main_container
        )
        for element in informative
    }
    articles = classify_article_membership(blocks, prose_lengths)
    cards = classify_card_openings(blocks)
    title_index = next(
        (
            i
            for i in title_section
            if blocks[i].element.tag == "h1" and prose_lengths[i]
        ),
        0,
    )

    positions, previous_part = [], None
    for i, (block, (previous_container, container)) in enumerate(
        zip(blocks, pairwise([None, *containers]))
    ):
        element, text = block.element, block.text
        is_link_before_title = (
            i < title_index and block.linked_share > LINK_DENSITY_THRESHOLD
        )
        shape = (
            min(len(text).bit_length(), 10),
            round(3 * block.linked_share),
            text[-1] in SENTENCE_ENDS,
            "©" in text,
            round(4 * prose_chars[container] / total_prose),
            link_chars[container] > prose_chars[container],
            _classify_container_relation(container, main_container),
            not content_marks <= element.marks,
            "all" if len(title_section) == len(blocks) else i in title_section,
            is_link_before_title,
            (
                "title"
                if element.tag == "h1" and articles[i] == "outside"
                else articles[i]
            ),
            (cards[i], articles[i] == "nested"),
        )
        cue = "none" if f"cue:{element.cue}" in wrapper_marks else element.cue
        marks = element.marks - wrapper_marks
        hint = hints.get(element.hinted, ())
        part = (
            BOILERPLATE_MARKERS.isdisjoint(marks),
            hint,
            is_link_before_title,
            i in title_section,
            cards[i] == "signed",
        )
        transition = (
            OTHER_PART
            if part != previous_part
            else SAME_CONTAINER if container is previous_container else OTHER_CONTAINER
        )
        previous_part = part
        if not BOILERPLATE_MARKERS.isdisjoint(marks):
            # Explicit boilerplate markers override content cues and hints from enclosing elements.
            cue = "marked" if cue in ("none", "content") else cue
            hint = ()
        positions.append(
            (_block_features(element.kind, marks, cue, shape) + hint, transition)
        )
    return positions


def _cumulative_lengths(blocks: list[Block]) -> np.ndarray:
    """Return prefix sums, where row n counts the characters, link characters and titles in the first n blocks."""
    counts = [
        (
            len(block.text),
            len(block.text) * block.linked_share,
            block.element.tag == "h1",
        )
        for block in blocks
    ]
    return np.cumsum([(0, 0, 0), *counts], axis=0)


def _hint_features(
    element: Element,
    blocks: list[Block],
    prefix_sums: np.ndarray,
    title_section: range,
    main_container: Element | None,
) -> tuple[str, ...]:
    """Return a hinted element's features: type, location, size, links, and whether its heading has the hint word."""
    (word, attribute, is_whole_name), first_block = element.hint, blocks[element.start]
    length, link_chars, title_count = (
        prefix_sums[element.end] - prefix_sums[element.start]
    )
    parent = element.parent
    if (
        title_count or element.kind in ("article", "main")
    ) and length >= TITLE_SECTION_RATIO * prefix_sums[-1, 0]:
        location = "around"
    elif (
        "article" in parent.marks
        or (len(title_section) < len(blocks) and element.start in title_section)
        or parent is main_container
    ):
        location = "within"
    else:
        location = "beside"
    opening = (
        "plain"
        if first_block.element.tag not in CAPTION_TAGS
        else "echo" if word in first_block.text.lower() else "heading"
    )
    features = (
        f"in={attribute}",
        f"opening={opening},{attribute}",
        f"topical={word in TOPICAL_WORDS},{is_whole_name},{attribute}",
        f"size={min(int(length).bit_length() // 2, 5)}",
        f"section={element.tag == 'section'},{attribute}",
        f"links={link_chars > LINK_DENSITY_THRESHOLD * length}",
    )
    return f"hint {location}", *(f"hint {location}: {feature}" for feature in features)


@lru_cache(maxsize=2**14)
def _block_features(
    tag: str, marks: frozenset[str], cue: str, shape: tuple
) -> tuple[str, ...]:
    names = "length links sentence copyright prose link_list kinship undeclared headed early_link article card".split()
    in_site_header = "header" in marks and marks.isdisjoint(CONTENT_MARKERS)
    if in_site_header and tag == "h1":
        tag, marks = "site_name", marks - {tag}
    return (
        f"tag={tag}",
        f"nearest={cue}",
        f"boilerplate={not BOILERPLATE_MARKERS.isdisjoint(marks)}",
        f"site_header={in_site_header}",
        f"plain_article={BOILERPLATE_MARKERS.isdisjoint(marks) and 'article' in marks}",
        *(f"in={mark}" for mark in sorted(marks)),
        *(f"{name}={value}" for name, value in zip(names, shape)),
    )


def _prose_length(block: Block, wrapper_marks: set[str]) -> float:
    """Count the characters in a block that are neither link text nor marked as boilerplate."""
    return (
        len(block.text) * (1 - block.linked_share)
        if BOILERPLATE_MARKERS & block.element.marks <= wrapper_marks
        else 0
    )


def _find_title_section_blocks(
    blocks: list[Block], prose_lengths: list[float]
) -> range:
    """Return the block indices of the smallest title section, or all indices if there is none.

    This keeps a multi-section article together and separates it from comments that contain more text.
    """
    prefix_sums = list(accumulate(prose_lengths, initial=0))
    title_section = range(len(blocks))
    for i, block in enumerate(blocks):
        if block.element.tag != "h1" or not prose_lengths[i]:
            continue
        element = block.element
        for _ in range(CONTAINER_LEVELS):
            element = element.parent or element
            if (
                prefix_sums[element.end] - prefix_sums[i + 1]
                >= TITLE_SECTION_RATIO * prefix_sums[-1]
            ):
                title_section = min(
                    title_section, range(element.start, element.end), key=len
                )
                break
    return title_section


def _find_wrapper_markers(blocks: list[Block]) -> set[str]:
    """Find false-positive boilerplate markers that cover the title and most of the text, such as a page-wide form.

    If every sentence is marked as boilerplate, a content element inside a form or widget substitutes for the title.
    """
    title_marks = [block.element.marks for block in blocks if block.element.tag == "h1"]
    candidates = BOILERPLATE_MARKERS.intersection(*title_marks or [()])
    sentences = [block.element for block in blocks if block.text[-1] in SENTENCE_ENDS]
    if not any(BOILERPLATE_MARKERS.isdisjoint(element.marks) for element in sentences):
        candidates = candidates.union(
            *(
                WRAPPER_MARKERS & element.marks
                for element in sentences
                if element.cue == "content"
            )
        )
    min_chars = WRAPPER_COVERAGE_THRESHOLD * sum(len(block.text) for block in blocks)
    return {
        mark
        for mark in candidates
        if sum(len(block.text) for block in blocks if mark in block.element.marks)
        >= min_chars
    }


def _find_container(element: Element) -> Element:
    """Find the element that groups a block with its siblings. An unnamed `div` or `td` is treated as a paragraph."""
    if (
        element.kind in ("div", "td")
        and not element.hint
        and element.marks - {element.kind} <= element.parent.marks
    ):
        element = element.parent
    for _ in range(CONTAINER_LEVELS):
        if element.tag in CONTAINER_TAGS or element.cue != element.parent.cue:
            break
        element = element.parent
    return element


def _classify_container_relation(
    container: Element, main_container: Element | None
) -> str:
    """Return a container's DOM relationship to the container with the most prose."""
    if main_container is None or container is main_container:
        return "none" if main_container is None else "same"
    if container.parent is main_container or container is main_container.parent:
        return "child" if container.parent is main_container else "parent"
    return "sibling" if container.parent is main_container.parent else "distant"


def _infer_labels_from_markup(blocks: list[Block]) -> list[bool]:
    """Infer labels if a boilerplate-free `article` has a single title and most of the prose; otherwise return [].

    Labels are never derived from element names, or the CRF would just learn to reproduce the cue list.
    """
    labels = ["article" in block.element.marks for block in blocks]
    main_blocks = list(compress(blocks, labels))
    is_unambiguous = (
        sum(block.element.tag == "h1" for block in main_blocks) == 1
        and all(block.linked_share < 0.5 for block in main_blocks)
        and not any(
            block.element.hinted or BOILERPLATE_MARKERS & block.element.marks
            for block in main_blocks
        )
        and 2 * sum(len(block.text) for block in main_blocks)
        > sum(len(block.text) for block in blocks)
    )
    return labels if is_unambiguous else []
