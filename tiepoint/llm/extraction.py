"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each node is labelled FRAME (an ancestor of the article), CONTENT or CLUTTER (boilerplate). Parent-child potentials
allow the model to keep a short line inside an article while dropping a long one in a footer.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from tiepoint.llm.arrays import get_lengths, get_start_offsets
from tiepoint.llm.corpus import sample_by_hash
from tiepoint.llm.dom import (
    FURNITURE,
    HEADING_TAGS,
    LANDMARK,
    NAMED_CONTENT,
    PLAIN,
    Node,
    parse,
)
from tiepoint.llm.tasks import Columns, map_chunks, map_groups
from tiepoint.llm.trees import Forest, TreeField

FRAME, CONTENT, CLUTTER = range(3)

# Prior log potentials of FRAME, CONTENT and CLUTTER for each feature. Training starts from these values and
# retains them wherever the labelled pages provide no evidence.
PRIOR_UNARY = {
    "element": (0, 0, 0),
    "furniture element": (0, 0, 4),
    "densest element": (0, 2, 0),
    "element around the densest": (6, 0, 0),
    "element in the densest": (0, 1, 0),
    "text": (-20, 0, 0),
    "text in furniture": (0, 0, 14),
    "text in the main landmark": (0, 4, 0),
    "text beside the main landmark": (0, 0, 6),
    "text in named content": (0, 1, 0),
    "text in the densest element": (0, 3, 0),
    "text beside the densest element": (0, 0, 1),
    "linked share": (0, 0, 4),
    "linked share beside landmarks": (0, 0, 6),
    "log length": (0, 0.5, 0),
    "ends a sentence": (0, 0.5, 0),
    "headline": (0, 4, 0),
}
# Indexed by child type (element or text), then parent state, then child state.
PRIOR_PAIRWISE = (
    ((0, 0, 0), (-6, 0, -3), (-8, -8, 0)),
    ((0, -2, 0), (0, 0, -3), (0, -8, 0)),
)
PRIOR_MODEL = TreeField(
    np.array(list(PRIOR_UNARY.values()), float), np.array(PRIOR_PAIRWISE, float)
)

# Extra weight for text at the headline. It halves with each subsequent block.
HEADLINE_BOOST = 16

POTENTIALS_SCHEMA = "unary array<array<double>>, pairwise array<array<array<double>>>"
EXTRACTS_SCHEMA = "page_id bigint, url string, text string, n_chars bigint, n_blocks bigint, confidence double"


def extract_text(pages: DataFrame, model: TreeField) -> DataFrame:
    """Extract the text blocks with a content probability above 0.5 from each page's full ``html``.

    Returns one row per input row: ``page_id``, ``url``, ``text`` (character references decoded, whitespace collapsed,
    one block per line), ``n_chars``, ``n_blocks`` and ``confidence`` (the lowest marginal of any keep/drop decision).

    Null or empty pages yield empty text, and malformed or deeply nested markup is parsed on a best-effort basis.
    Duplicate rows and null ids pass through, other columns are ignored, and empty input yields empty output.
    No shuffle is required.
    """
    utf8_pages = pages.select("page_id", "url", make_valid_utf8("html").alias("html"))
    return map_chunks(
        utf8_pages, "html", partial(_extract, model=model), EXTRACTS_SCHEMA
    )


def train_extractor(labelled_pages: DataFrame, max_pages: int = 300) -> TreeField:
    """Fit the potentials on up to ``max_pages`` rows of ``html`` and ``main_text``, sampled by ``page_id`` hash.

    ``main_text`` has one block per line. If it is null, labels are derived from the page's landmarks, and pages
    without any are skipped. Each page is augmented with a copy stripped of its content hints, so the model also
    handles articles without semantic markup. Returns :data:`PRIOR_MODEL` if there are no usable pages.
    """
    text_columns = (make_valid_utf8(name).alias(name) for name in ("html", "main_text"))
    sample = sample_by_hash(
        labelled_pages.select("page_id", *text_columns), "page_id", max_pages
    )
    potentials = map_groups(sample.groupBy(), _train, POTENTIALS_SCHEMA)
    return next(
        (
            TreeField(np.array(unary), np.array(pairwise))
            for unary, pairwise in potentials.collect()
        ),
        PRIOR_MODEL,
    )


def label_from_markup(pages: DataFrame) -> DataFrame:
    """Select pages with an ``<article>`` or ``<main>`` tag as training data for use when no manual labels exist."""
    landmark_pages = pages.filter(col("html").rlike(r"(?i)<(article|main)[\s>]"))
    return landmark_pages.select(
        "page_id", "html", lit(None).cast("string").alias("main_text")
    )


class _PageLayout:
    """The flattened nodes of a batch of pages, with their model-independent layout features."""

    def __init__(self, pages: list[list[Node]]):
        parents, depths, tags, hints, self.texts, link_lengths = zip(
            *(node for page in pages for node in page), strict=True
        )
        self.starts = get_start_offsets(get_lengths(pages))
        self.page = np.repeat(np.arange(len(pages)), get_lengths(pages))
        parents = np.array(parents)
        self.hint = np.array(hints)
        self.linked = np.array(link_lengths)
        self.forest = Forest(
            np.where(parents < 0, -1, parents + self.starts[self.page]),
            np.array(depths),
        )
        self.length = get_lengths(self.texts)
        self.is_text = self.length > 0
        self.is_paragraph = np.array(
            [tag == "p" or tag in HEADING_TAGS for tag in tags]
        )
        self.headline = self.is_text & (np.array(tags) == "h1")

        node_indices = np.arange(len(parents))
        nearest_landmark = self.forest.max_above(
            np.where(self.hint == LANDMARK, node_indices, -1)
        )
        prose_lengths = (self.length - self.linked) * ~self.headline
        self.furniture = (self.hint == FURNITURE) & ~self._wraps_article(prose_lengths)
        self.in_furniture = self.forest.max_above(self.furniture)

        # Downweight text outside landmarks, and ignore it if the page has a headline inside a landmark.
        has_landmark_headline = (
            self._per_page(self.headline & (nearest_landmark >= 0)) > 0
        )
        weights = (
            np.where(nearest_landmark >= 0, 1.0, 0.25 * ~has_landmark_headline)
            * ~self.in_furniture
        )
        self.densest = self._densest((prose_lengths + 0.01 * self.length) * weights)
        main_landmark = np.maximum.reduceat(
            np.where(self.densest, nearest_landmark, -1), self.starts
        )[self.page]
        self.has_main, self.in_main = main_landmark >= 0, self.forest.max_above(
            node_indices == main_landmark
        )

    def features(self) -> np.ndarray:
        """Build the node feature matrix, with one column per entry of :data:`PRIOR_UNARY`."""
        is_text = self.is_text
        is_candidate = self.is_text & ~self.in_furniture
        in_densest = self.forest.max_above(self.densest)
        in_article = in_densest | self.in_main
        link_density = self.linked / np.maximum(self.length, 1)
        columns = {
            "element": ~is_text,
            "furniture element": self.furniture,
            "densest element": self.densest,
            "element around the densest": (self.forest.sum_below(self.densest) > 0)
            & ~in_article,
            "element in the densest": ~is_text & ~self.in_furniture & in_article,
            "text": is_text,
            "text in furniture": is_text & self.in_furniture,
            "text in the main landmark": is_candidate & self.in_main,
            "text beside the main landmark": is_candidate
            & self.has_main
            & ~self.in_main,
            "text in named content": is_candidate
            & self.forest.max_above(self.hint == NAMED_CONTENT),
            "text in the densest element": is_candidate & in_densest,
            "text beside the densest element": is_candidate & ~in_article,
            "linked share": link_density,
            "linked share beside landmarks": link_density * ~self.in_main,
            "log length": is_candidate * (np.log1p(self.length) - 4),
            "ends a sentence": is_candidate
            & np.array([block.endswith((".", "!", "?", "。")) for block in self.texts]),
            "headline": is_candidate & self.headline,
        }
        return np.column_stack([columns[name] for name in PRIOR_UNARY])

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Derive node states from leaf labels. CONTENT starts at the content leaves' lowest common ancestor."""
        content_counts = self.forest.sum_below(is_content)
        is_common_ancestor = (
            ~self.is_text
            & (content_counts > 0)
            & (content_counts == self._per_page(is_content))
        )
        states = np.where(content_counts > 0, CONTENT, CLUTTER)
        states[self.forest.parent[is_common_ancestor & (self.forest.parent >= 0)]] = (
            FRAME
        )
        return states

    def _per_page(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.page, values)[self.page]

    def _wraps_article(self, prose_lengths: np.ndarray) -> np.ndarray:
        """Elements such as a page-wide form, which are no furniture whatever their name."""
        prose_fraction = self.forest.sum_below(prose_lengths) / np.maximum(
            self._per_page(prose_lengths), 1
        )
        has_content_hint = (self.hint == LANDMARK) | (self.hint == NAMED_CONTENT)
        contains_content_hint, contains_headline = (
            self.forest.sum_below(mask) > 0
            for mask in (has_content_hint, self.headline)
        )
        contains_titled_content = (
            self.forest.sum_below(
                has_content_hint & contains_headline & (prose_fraction > 0)
            )
            > 0
        )
        wraps_most_prose = (
            contains_headline
            & ~self.forest.max_above(has_content_hint)
            & (prose_fraction > 0.5)
        )
        return (
            contains_titled_content
            | (contains_content_hint & (prose_fraction > 0.99))
            | wraps_most_prose
        )

    def _densest(self, text_scores: np.ndarray) -> np.ndarray:
        """Flag the element with the highest text density on each page, counting its own text and its paragraphs.

        Other children get half weight, or nearly full weight next to a headline. Text directly after the headline is
        boosted so that a long comment thread cannot outscore the article above it.
        """
        parents = self.forest.parent
        node_indices = np.arange(len(text_scores))
        last_headline = np.maximum.accumulate(
            np.where(self.headline & ~self.in_furniture, node_indices, -1)
        )
        block_positions = np.cumsum(self.is_text)
        headline_distance = np.where(
            last_headline >= self.starts[self.page],
            block_positions - block_positions[last_headline],
            np.inf,
        )
        boost = 1 + HEADLINE_BOOST * 0.5**headline_distance

        def sum_children(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                parents[parents >= 0], values[parents >= 0], len(parents)
            )

        own_scores = sum_children(text_scores * boost)
        has_headline_child = (sum_children(sum_children(self.headline)) > 0) & (
            parents >= 0
        )
        direct_scores = (
            own_scores + sum_children(own_scores * self.is_paragraph)
        ) * ~self.is_paragraph
        density = direct_scores + np.where(
            has_headline_child, 0.99, 0.5
        ) * sum_children(direct_scores)
        return (density > 0) & (
            density == np.maximum.reduceat(density, self.starts)[self.page]
        )


def _train(sample: pa.Table) -> Columns:
    pages, labels = [], []
    for row in sample.sort_by(
        [("page_id", "ascending"), ("html", "ascending")]
    ).to_pylist():
        nodes = parse(row["html"])
        if row["main_text"] is not None:
            content_blocks = {
                " ".join(line.split()) for line in row["main_text"].split("\n")
            } - {""}
            is_content = np.array([node.text in content_blocks for node in nodes])
        elif (layout := _PageLayout([nodes])).has_main[0]:
            is_content = layout.is_text & layout.in_main & ~layout.in_furniture
        else:
            continue
        pages += [nodes, [node._replace(hint=PLAIN) for node in nodes]]
        labels += [is_content, is_content]
    model = PRIOR_MODEL
    if pages:
        layout = _PageLayout(pages)
        states = layout.states(np.concatenate(labels))
        model = model.fitted(
            layout.forest, layout.features(), layout.is_text.astype(int), states
        )
    return {"unary": [model.unary.tolist()], "pairwise": [model.pairwise.tolist()]}


def _extract(chunk: pa.RecordBatch, model: TreeField) -> Columns:
    layout = _PageLayout([parse(html) for html in chunk["html"].to_pylist()])
    content_probs = model.marginals(
        layout.forest, layout.features(), layout.is_text.astype(int)
    )[0][:, CONTENT]
    is_content = layout.is_text & (content_probs > 0.5)
    content_blocks = list(compress(layout.texts, is_content))
    block_counts = np.bincount(layout.page[is_content], minlength=len(chunk))
    texts = [
        "\n".join(content_blocks[start : start + count])
        for start, count in zip(
            get_start_offsets(block_counts), block_counts, strict=True
        )
    ]
    node_confidence = np.where(
        layout.is_text, np.maximum(content_probs, 1 - content_probs), 1.0
    )
    return {
        "page_id": chunk["page_id"],
        "url": chunk["url"],
        "text": texts,
        "n_chars": get_lengths(texts),
        "n_blocks": block_counts,
        "confidence": np.minimum.reduceat(node_confidence, layout.starts).round(6),
    }
