"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node is classified as boilerplate, content, or a wrapper around both. Node potentials come from
the markup and subtree text, and edge potentials couple parent and child states. Message passing
then computes each text block's marginal probability of being content.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_lists,
    unpack_lists,
)
from tickloom.llm.dom import (
    ARTICLE,
    FURNITURE,
    MAIN,
    NEUTRAL,
    TEXT_TAG,
    Node,
    parse_page,
)
from tickloom.llm.tree_model import Forest, TreeModel
from tickloom.llm.words import slice_batches

BOILERPLATE, CONTENT, WRAPPER = range(3)

# A node's position relative to the core, the element with the page's highest text density.
OUTSIDE, ABOVE, CORE, INSIDE = range(4)

# Tag categories, and bin edges for the numeric features.
TAG_CLASSES = {
    "p": 1,
    "blockquote": 1,
    "pre": 1,
    "h1": 2,
    "h2": 3,
    "h3": 3,
    "h4": 3,
    "li": 4,
}
LINK_DENSITY_BINS = (0.05, 0.35, 0.7)
TEXT_LENGTH_BINS = (1, 25, 80, 300)

# Prior log potentials of (boilerplate, content, wrapper) for each feature value.
PRIOR_WEIGHTS = {
    "role": [(0, 0, 0), (-2, 0, 0), (-3, 3, 0), (40, 0, 0)],
    "under furniture": [(0, 0, 0), (8, 0, 0)],
    "under article": [(0, 0, 0), (0, 1.5, 0)],
    "place": [(2, 0, 0), (0, 0, 2), (0, 3, 0), (0, 1, 0)],
    "tag": [(0, 0, 0), (0, 0.3, 0), (0, 4, 0), (0, 0.2, 0), (0, 0, 0)],
    "link share": [(0, 0, 0), (0, 0, 0), (1, 0, 0), (4, 0, 0)],
    "length": [(0, 0, 0), (0.3, 0, 0), (0, 0, 0), (0, 0.3, 0), (0, 0.6, 0)],
}

# Prior edge log potentials, indexed by child kind (element, text), parent state and child state.
PRIOR_EDGES = [
    [(0, -12, -12), (-3, 0, -12), (0, -1, 0)],
    [(0, -12, -30), (-4, 0, -30), (0, -2, -30)],
]

PRIOR_MODEL = TreeModel(
    np.vstack(list(PRIOR_WEIGHTS.values())), np.array(PRIOR_EDGES, float)
)

# Precision of the prior, per training page.
REGULARIZATION_PER_PAGE = 0.02


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for each row.

    Blocks whose content probability exceeds ``threshold`` are joined in document order, separated
    by a blank line. Character references are decoded, and whitespace within a block is collapsed.
    Null or empty ``html`` yields an empty string; malformed, deeply nested and long pages are parsed
    in full. Rows are independent, so nulls and duplicates are preserved. Other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html", 1 << 20):
            trees = PageTrees([parse_page(html) for html in batch["html"].to_pylist()])
            is_content = model.marginals(trees.forest())[0][:, CONTENT] > threshold
            texts = pa.array(trees.texts(is_content), pa.string())
            yield batch.drop_columns("html").append_column("text", texts)

    input_df = pages.selectExpr("bigint(page_id)", "string(url)", "string(html)")
    extracted_df = input_df.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def label_by_markup(pages: DataFrame, max_pages: int = 400) -> DataFrame:
    """Automatically label pages with a single ``<article>``, returning ``html`` and ``text``.

    Examines up to ``max_pages`` pages, sampled by a hash of their ``html``.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            trees = PageTrees([parse_page(html) for html in batch["html"].to_pylist()])
            is_article = (
                np.array([node.tag == "article" for node in trees.nodes])
                & ~trees.furnished
            )
            has_single_article = (
                np.bincount(trees.page[is_article], minlength=len(batch)) == 1
            )
            texts = pa.array(
                trees.texts(trees.below(is_article) & ~trees.furnished), pa.string()
            )
            yield batch.append_column("text", texts).filter(has_single_article)

    sample_df = _sample_pages(pages.selectExpr("string(html)"), max_pages)
    return sample_df.mapInArrow(label_batches, "html string, text string").filter(
        "text != ''"
    )


def train_content_model(
    labelled_pages: DataFrame, max_pages: int = 400, max_nodes: int = 1000
) -> TreeModel:
    """Train a model on ``html`` and its main ``text``, formatted as by ``extract_main_text``.

    Collects features to the driver for up to ``max_pages`` pages of at most ``max_nodes`` nodes.
    Each page is also included without its article markup, so the model generalizes to pages that
    lack it. Rows with a null are dropped. Returns the prior model if no pages remain.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            trees = PageTrees([parse_page(html) for html in batch["html"].to_pylist()])
            states = trees.states(batch["text"].to_pylist())
            for forest in trees.forest(), trees.forest(article_markup=False):
                parent_offsets = np.arange(len(states)) - forest.parent
                structure = parent_offsets, forest.depth, forest.kind
                rows = np.column_stack([*structure, states, forest.features])
                node_tables = pack_lists(
                    rows.ravel().astype(np.int32), trees.offsets * rows.shape[1]
                )
                yield pa.record_batch(
                    {"nodes": node_tables.filter(np.diff(trees.offsets) <= max_nodes)}
                )

    sample_df = _sample_pages(
        labelled_pages.selectExpr("string(html)", "string(text)"), max_pages
    )
    node_tables = sample_df.mapInArrow(extract_features, "nodes array<int>").toArrow()[
        "nodes"
    ]
    if not len(node_tables):
        return PRIOR_MODEL
    rows = unpack_lists(node_tables)[0].reshape(-1, 4 + len(PRIOR_WEIGHTS))
    parent_offsets, depth, kind, states = rows[:, :4].T
    forest = Forest(np.arange(len(rows)) - parent_offsets, depth, kind, rows[:, 4:])
    return PRIOR_MODEL.fitted(
        forest, states, REGULARIZATION_PER_PAGE * len(node_tables)
    )


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` distinct rows without nulls, by smallest ``html`` hash."""
    pages = pages.dropna().withColumn("draw", F.xxhash64("html"))
    hashes_df = pages.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample_df = pages.join(F.broadcast(hashes_df), "draw", "left_semi").dropDuplicates(
        ["draw"]
    )
    return sample_df.orderBy("draw").limit(max_pages).drop("draw")


class PageTrees:
    """The DOM nodes of a batch of pages, stored as columnar arrays."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.offsets = lengths_to_offsets(np.array([len(page) for page in pages]))
        self.page = offsets_to_parent_indices(self.offsets)
        rows = [
            (
                n.parent,
                n.depth,
                n.role,
                TAG_CLASSES.get(n.tag, 0),
                len(n.text),
                n.linked,
            )
            for n in self.nodes
        ]
        parent, depth, role, self._tag, self._chars, self._linked = np.array(rows).T
        self._shape = Forest(
            parent + self.offsets[self.page], depth, np.sign(self._chars), None
        )

        # Some pages wrap everything in a form, or in a layout that is named after its sidebar.
        non_link_chars = self.subtree_sums(self._chars - self._linked)
        landmarks = np.array(
            [node.tag in ("h1", "main", "article") for node in self.nodes]
        )
        landmarks = self.subtree_sums(landmarks)
        n_paragraphs = self.subtree_sums(self._tag == TAG_CLASSES["p"])
        roots = self.offsets[self.page]
        is_wrapper = (
            (2 * non_link_chars > non_link_chars[roots])
            & (landmarks == landmarks[roots])
            & (landmarks * n_paragraphs > 0)
        )
        self._role = np.where((role == FURNITURE) & is_wrapper, NEUTRAL, role)
        self.furnished = self.below(self._role == FURNITURE)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.int64)
        for nodes in reversed(self._shape.levels):
            np.add.at(sums, self._shape.parent[nodes], sums[nodes])
        return sums

    def below(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and all their descendants."""
        mask = mask.copy()
        for nodes in self._shape.levels:
            mask[nodes] |= mask[self._shape.parent[nodes]]
        return mask

    def forest(self, article_markup: bool = True) -> Forest:
        """Build a forest with the features defined in ``PRIOR_WEIGHTS``."""
        structure, role = self._shape, self._role
        if not article_markup:
            role = np.where(np.isin(role, (MAIN, ARTICLE)), NEUTRAL, role)
        position = self._places(role)
        # Teasers also use article markup, so only trust it on the core and its ancestors.
        role = np.where(
            (role != FURNITURE) & np.isin(position, (OUTSIDE, INSIDE)), NEUTRAL, role
        )
        n_chars = self.subtree_sums(self._chars)
        features = [
            role,
            self.furnished,
            self.below(role == ARTICLE),
            position,
            np.where(structure.kind == 1, self._tag[structure.parent], self._tag),
            np.digitize(
                self.subtree_sums(self._linked) / np.maximum(n_chars, 1),
                LINK_DENSITY_BINS,
            ),
            np.digitize(n_chars, TEXT_LENGTH_BINS),
        ]
        feature_offsets = lengths_to_offsets(
            np.array([len(weights) for weights in PRIOR_WEIGHTS.values()])
        )[:-1]
        return Forest(
            structure.parent,
            structure.depth,
            structure.kind,
            np.column_stack(features) + feature_offsets,
        )

    def states(self, texts: list[str]) -> np.ndarray:
        """Derive node labels from the given main texts, with one content region per page."""
        blocks = [set(text.split("\n\n")) for text in texts]
        in_main_text = [
            node.text in blocks[page]
            for node, page in zip(self.nodes, self.page.tolist())
        ]
        content_counts = self.subtree_sums(
            np.array(in_main_text) & (self._chars > 0) & ~self.furnished
        )
        has_all_content = (
            content_counts == content_counts[self.offsets[self.page]]
        ) & (self._shape.kind == 0)
        states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
        states[
            self._shape.parent[
                has_all_content & (content_counts > 0) & (self._shape.depth > 0)
            ]
        ] = WRAPPER
        return states

    def texts(self, mask: np.ndarray) -> list[str]:
        """Join the text blocks selected by ``mask`` into one string per page."""
        blocks = [[] for _ in self.offsets[1:]]
        for i in np.flatnonzero(mask).tolist():
            if self.nodes[i].tag == TEXT_TAG:
                blocks[self.page[i]].append(self.nodes[i].text)
        return ["\n\n".join(page) for page in blocks]

    def _places(self, role: np.ndarray) -> np.ndarray:
        """Return each node's position relative to its page's core.

        Non-link text counts fully towards its container and half towards the container's parent.
        """
        parent = np.where(
            self._shape.depth > 0, self._shape.parent, self.offsets[self.page]
        )
        role_weights = (
            1 + 9 * self.below(role == MAIN) + 90 * self.below(role == ARTICLE)
        )
        in_paragraph = self._tag[parent] > 0
        text_scores = (
            (self._chars - self._linked)
            * ~self.furnished
            * role_weights
            * (1 + 2 * in_paragraph)
        )
        container = np.where(in_paragraph, parent[parent], parent)
        density = np.bincount(container, text_scores, len(parent))
        density += np.bincount(
            parent[container],
            text_scores * (parent[container] != container) / 2,
            len(parent),
        )
        # Comments may be longer than the article, so boost containers near the headline.
        has_headline = np.zeros(len(parent), bool)
        has_headline[parent[(self._tag == TAG_CLASSES["h1"]) & ~self.furnished]] = True
        density *= 1 + 7 * has_headline + 2 * has_headline[parent]
        is_core = np.zeros(len(parent), bool)
        is_core[np.lexsort((-density, self.page))[self.offsets[:-1]]] = True
        is_core &= density > 0
        contains_core = self.subtree_sums(is_core) > 0
        return np.select(
            [is_core, self.below(is_core), contains_core],
            [CORE, INSIDE, ABOVE],
            OUTSIDE,
        )
