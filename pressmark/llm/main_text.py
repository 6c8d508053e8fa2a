"""Extracts the main content of HTML pages with a tree-structured graphical model.

Each DOM node is labelled content or non-content. Its unary potential comes from its features, and a pairwise
potential couples it to its parent. An upward and a downward pass of sum-product belief propagation give each text
block its exact marginal probability of being content. Inference is vectorized over a batch of pages, level by level.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from pressmark.functions.columns import ColumnOrName
from pressmark.llm import arrays, dom
from pressmark.llm.corpus import bounded_sample
from pressmark.llm.layouts import generate_synthetic_pages
from pressmark.llm.optimize import minimize

MAX_BATCH_BYTES = 2**20
SEPARATOR = "\n\n"
SENTENCE_ENDS = tuple(".!?。")
# A block of at most this many characters may be a label, such as an author's name or the word "Advertisement".
MAX_LABEL_CHARS = 30
BOILERPLATE_MASK = dom.FURNITURE | dom.FURNITURE_NAME | dom.DOUBTFUL_NAME


class Forest:
    """The DOM trees of a batch of pages, stored as flat arrays."""

    def __init__(self, pages: Iterable[str | None]):
        trees = [dom.parse(page or "") for page in pages]
        parent, depth, role, self.text, link_chars = (
            list(chain.from_iterable(column)) for column in zip(*trees)
        )
        sizes = np.array([len(tree.parent) for tree in trees])
        self.pages, self.size = len(trees), len(parent)
        self.page = arrays.segment_ids(sizes)
        self.root = np.repeat(arrays.start_offsets(sizes), sizes)
        self.parent = self.root + np.maximum(parent, 0)
        self.role = np.array(role)
        self.linked = np.array(link_chars)
        self.chars = np.fromiter(map(len, self.text), np.int64, self.size)
        self.roots, *self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )

    def has(self, roles: int) -> np.ndarray:
        return self.role & roles > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def holds(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its descendants."""
        return self.below(mask) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parent[level]]
        return mask

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return, for each node, the index of the highest-scoring node on its page. Ties go to the first."""
        best = np.flatnonzero(
            scores == np.maximum.reduceat(scores, self.roots)[self.page]
        )
        return best[arrays.is_run_start(self.page[best])][self.page]

    def joined(self, selected: np.ndarray) -> pa.Array:
        """Concatenate each page's selected text blocks in document order."""
        selected = selected & self.has(dom.TEXT)
        blocks = pa.array(compress(self.text, selected), pa.string())
        blocks_per_page = np.bincount(self.page[selected], minlength=self.pages)
        return pc.binary_join(arrays.list_array(blocks_per_page, blocks), SEPARATOR)


def _find_content_wrappers(forest: Forest) -> np.ndarray:
    """Flag elements that wrap the page's main content, regardless of their name.

    A wrapper either contains the title and nearly all text, or contains a titled article on a page that would have
    no title, and less text than that article, left after boilerplate removal.
    """
    non_link_chars = forest.chars - forest.linked
    is_title = forest.has(dom.TITLE)
    root = forest.root
    subtree_chars = forest.below(non_link_chars)
    has_title = forest.holds(is_title)
    wraps_all = (
        has_title
        & (subtree_chars > 0.8 * subtree_chars[root])
        & (forest.below(forest.has(dom.PARAGRAPH)) > 1)
    )
    is_retained = ~forest.within(forest.has(BOILERPLATE_MASK | dom.HEADER) & ~wraps_all)
    has_other_content = forest.holds(
        is_retained
        & (
            is_title
            | forest.has(dom.LANDMARK) & forest.holds(non_link_chars * is_retained)
        )
    )[root]
    is_candidate = (
        forest.has(dom.LANDMARK)
        & has_title
        & ~has_other_content
        & (subtree_chars > forest.below(non_link_chars * is_retained)[root])
    )
    is_main_article = is_candidate & (
        np.arange(forest.size)
        == forest.best_of_page(subtree_chars * (is_candidate & ~is_retained))
    )
    return wraps_all | forest.holds(is_main_article) & forest.has(
        dom.DIVISION | dom.LANDMARK
    )


def _flag_boilerplate(forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return three masks of nodes inside boilerplate: by tag (such as nav), by unambiguous name and by ambiguous name.

    A header counts as boilerplate unless it belongs to an article.
    """
    not_wrapper = ~_find_content_wrappers(forest)
    in_article = forest.within(forest.has(dom.LANDMARK))
    is_content_heading = forest.within(forest.has(dom.HEADING)) & forest.within(
        forest.has(dom.CONTENT_NAME)
    )
    in_header = forest.within(
        forest.has(dom.HEADER) & not_wrapper & ~in_article
    ) & ~forest.holds(is_content_heading)
    roles = dom.FURNITURE, dom.FURNITURE_NAME, dom.DOUBTFUL_NAME
    by_tag, by_name, by_ambiguous_name = (
        forest.within(forest.has(role) & not_wrapper) for role in roles
    )
    return by_tag | in_header, by_name, by_ambiguous_name


def _in_main_article(
    forest: Forest, prose_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each node is in the main article element, and its page's title node (the root if untitled).

    Comments and teasers may also be article elements. The main article is the innermost one containing the title or,
    failing that, the first prose after the title. On a page without a title, every article element counts.
    """
    node = np.arange(forest.size)
    is_landmark = forest.has(dom.LANDMARK)
    in_any_article = forest.within(is_landmark)
    title_chars = prose_chars * forest.within(forest.has(dom.TITLE))
    title = forest.best_of_page(
        np.where(
            in_any_article, np.sign(title_chars) * (prose_chars.max() + 1), title_chars
        )
    )
    content_start = np.where(
        in_any_article[title],
        title,
        forest.best_of_page((prose_chars > 0) & (node > title)),
    )
    is_main_article = is_landmark & (
        node
        == forest.best_of_page(
            node * (is_landmark & forest.holds(node == content_start))
        )
    )
    return (
        np.where(title == forest.root, in_any_article, forest.within(is_main_article)),
        title,
    )


def _is_declared_content(forest: Forest) -> np.ndarray:
    by_tag, by_name, _ = _flag_boilerplate(forest)
    in_boilerplate = by_tag | by_name
    return (
        _in_main_article(forest, (forest.chars - forest.linked) * ~in_boilerplate)[0]
        & ~in_boilerplate
    )


def _flag_container_types(forest: Forest, is_eligible: np.ndarray) -> list[np.ndarray]:
    """Flag nodes inside headed sections, containers labelled as boilerplate, authored posts and comment threads.

    Only ``is_eligible`` elements are considered as containers.
    """
    node = np.arange(forest.size)
    blocks = np.append(np.flatnonzero(forest.has(dom.TEXT)), 0)
    first_block = blocks[np.searchsorted(blocks[:-1], node)]
    is_container = (
        is_eligible
        & forest.has(dom.DIVISION | dom.SECTION | dom.LANDMARK)
        & forest.holds(forest.has(dom.TEXT))
    )
    starts_with_heading = forest.has(dom.HEADING)[forest.parent[first_block]]

    def count_children(mask: np.ndarray) -> np.ndarray:
        return np.bincount(forest.parent, mask, forest.size)

    is_label = forest.has(dom.TEXT) & (forest.chars <= MAX_LABEL_CHARS)
    is_boilerplate_text = is_label.copy()
    is_boilerplate_text[is_label] = [
        _is_boilerplate_label(text) for text in compress(forest.text, is_label)
    ]
    has_paragraphs = count_children(forest.has(dom.PARAGRAPH)) > 0
    is_post = is_container & has_paragraphs & ~starts_with_heading
    has_byline = (
        is_post & is_label[first_block] & (forest.below(forest.has(dom.TEXT)) > 1)
    )
    is_thread = is_container & ~has_paragraphs & (count_children(is_post) > 0)
    masks = (
        is_container & starts_with_heading & has_paragraphs,
        is_container & is_boilerplate_text[first_block],
        has_byline,
        is_thread,
    )
    return [
        forest.within(mask)
        for mask in (*masks, is_thread & (count_children(has_byline) > 0))
    ]


def _is_boilerplate_label(text: str) -> bool:
    words = dom.tokenize_name(text)
    return 2 * len(words & dom.BOILERPLATE_WORDS) > len(words)


def _extract_features(forest: Forest) -> np.ndarray:
    """Build each node's markup and structural features. Structural features get separate weights inside an article."""
    node = np.arange(forest.size)
    parent = forest.parent
    root = forest.root
    by_tag, by_name, by_ambiguous_name = _flag_boilerplate(forest)
    in_boilerplate = by_tag | by_name
    is_text = forest.has(dom.TEXT)
    prose_chars = (forest.chars - forest.linked) * ~in_boilerplate
    in_article, title = _in_main_article(forest, prose_chars)
    in_named_content = forest.within(forest.has(dom.CONTENT_NAME)) & ~in_boilerplate
    n_chars = forest.below(forest.chars)
    n_blocks = np.maximum(forest.below(is_text), 1)
    link_density = forest.below(forest.linked) / np.maximum(n_chars, 1)
    n_sentence_ends = forest.below(
        np.array([text.endswith(SENTENCE_ENDS) for text in forest.text])
    )
    has_copyright_or_control = forest.holds(
        np.array(["©" in text for text in forest.text]) | forest.has(dom.CONTROL)
    )

    # The top candidate is the element whose direct paragraphs contain the most prose. The title scope is the innermost
    # element containing both the page title and more than 10% as much prose as the top candidate.
    paragraph_score, direct_text_score = (
        np.bincount(ancestor, np.sqrt(prose_chars), forest.size)
        for ancestor in (parent[parent], parent)
    )
    prose_score = paragraph_score + direct_text_score / 2
    top_candidate = forest.best_of_page(prose_score)
    subtree_prose = forest.below(prose_chars * (node != title))
    title_scope = forest.best_of_page(
        node
        * forest.holds(node == title)
        * (subtree_prose > 0.1 * subtree_prose[top_candidate])
    )
    in_top_candidate = forest.within(node == top_candidate)
    in_title_scope = forest.within(node == title_scope)
    has_title = title != root
    has_article, has_named_content = (
        forest.holds(prose_chars * mask)[root]
        for mask in (in_article, in_named_content)
    )

    element = np.where(is_text, parent, node)
    excludes_title = ~forest.holds(has_title & (node == title))
    in_section, *aside_masks = _flag_container_types(
        forest, excludes_title & (subtree_prose < subtree_prose[root])
    )
    # Flag generic divs that are siblings of paragraphs. A trailing div comes after the last of those paragraphs.
    last_paragraph = np.zeros(forest.size, np.int64)
    np.maximum.at(last_paragraph, parent, node * forest.has(dom.PARAGRAPH))
    is_sibling_div = (
        forest.has(dom.DIVISION)
        & (last_paragraph[parent] > 0)
        & ~forest.holds((node == title) | (node == top_candidate))
    )
    in_trailing_div = forest.within(is_sibling_div & (node > last_paragraph[parent]))
    structural_features = [
        *(
            forest.has(role)[element]
            for role in (dom.PARAGRAPH, dom.HEADING, dom.TITLE, dom.ITEM)
        ),
        is_sibling_div[element],
        in_trailing_div,
        in_section,
        *aside_masks,
        by_ambiguous_name,
        by_ambiguous_name & in_section,
        by_name & in_section & forest.within(forest.has(dom.SECTION)),
        link_density,
        link_density > 0.8,
        link_density[parent[element]],
        np.minimum(np.log1p(n_chars / n_blocks), 6) / 3,
        n_sentence_ends / n_blocks,
        has_copyright_or_control,
        has_copyright_or_control[parent[element]] & (parent[element] != title_scope),
        in_top_candidate,
        parent[element] == top_candidate,
        prose_score[parent[element]] / np.maximum(prose_score[top_candidate], 1),
        ~in_top_candidate & (node > top_candidate),
        has_title & in_title_scope,
        has_title & ~in_title_scope,
        has_title & ((parent[element] == title_scope) | (element == title_scope)),
        has_title & (node < title) & ~forest.holds(node == title),
        subtree_prose / np.maximum(subtree_prose[root], 1),
        has_named_content & ~in_named_content,
        np.ones(forest.size),
    ]
    div_link_density = in_article * link_density * forest.has(dom.DIVISION)[element]
    markup_features = [
        in_article,
        div_link_density,
        in_named_content,
        by_tag,
        by_name,
        has_article & ~in_article,
    ]
    return np.column_stack(
        [
            *structural_features,
            *(feature * in_article for feature in structural_features),
            *markup_features,
        ]
    )


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run exact belief propagation, given each node's log-potentials for being content and for matching its parent.

    Returns each node's marginal probability of being content, its probability of having the same label as its
    parent, and the log partition function.
    """
    upward = unary.copy()
    messages = np.zeros(forest.size)
    log_partition = 0.0
    for level in reversed(forest.levels):
        log_normalizer = np.logaddexp(pairwise[level], upward[level])
        messages[level] = (
            np.logaddexp(0, upward[level] + pairwise[level]) - log_normalizer
        )
        np.add.at(upward, forest.parent[level], messages[level])
        log_partition += log_normalizer.sum()

    belief = upward.copy()
    agreement = np.zeros(forest.size)
    for level in forest.levels:
        outside = belief[forest.parent[level]] - messages[level]
        inside = upward[level]
        coupling = pairwise[level]
        belief[level] += np.logaddexp(0, outside + coupling) - np.logaddexp(
            coupling, outside
        )
        agreement[level] = arrays.sigmoid(
            coupling + np.logaddexp(0, outside + inside) - np.logaddexp(outside, inside)
        )
    return (
        arrays.sigmoid(belief),
        agreement,
        log_partition + np.logaddexp(0, upward[forest.roots]).sum(),
    )


@dataclass(frozen=True)
class ContentModel:
    """Content classifier with a ``weights`` row each for elements and text blocks. The last column is the pairwise weight."""

    weights: np.ndarray

    def potentials(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_text = forest.has(dom.TEXT)
        element_scores, text_scores = self.weights[:, :-1] @ features.T
        return (
            np.where(is_text, text_scores, element_scores),
            self.weights[is_text.astype(int), -1],
        )

    def extract(self, pages: Sequence[str | None]) -> pa.Array:
        forest = Forest(pages)
        return forest.joined(
            sum_product(forest, *self.potentials(forest, _extract_features(forest)))[0]
            > 0.5
        )

    def main_text(self, html: ColumnOrName) -> Column:
        """Return the text blocks with content probability above 0.5, in document order, separated by blank lines.

        The whole page is parsed, however long, deeply nested or malformed. A null or empty page, or one without
        content, yields an empty string. The result depends only on the page, not on duplicate rows or other columns.
        """

        def extract_batch(pages: pa.Array) -> pa.Array:
            chunks = (
                self.extract(pages[page_slice].to_pylist())
                for page_slice in arrays.text_slices(pages, MAX_BATCH_BYTES)
            )
            return pa.concat_arrays([pa.array([], pa.string()), *chunks])

        return arrow_udf(extract_batch, "string")(html)


def _train(
    examples: Sequence[tuple[str, str | None]], penalty: float, steps: int
) -> ContentModel:
    forest = Forest(page for page, _ in examples)
    features = _extract_features(forest)
    is_text = forest.has(dom.TEXT)
    is_declared = _is_declared_content(forest)
    target_blocks = [
        text if text is None else set(text.split(SEPARATOR)) for _, text in examples
    ]
    label_inputs = zip(
        forest.text, is_declared, (target_blocks[page] for page in forest.page)
    )
    is_target = np.array(
        [
            declared if blocks is None else text in blocks
            for text, declared, blocks in label_inputs
        ]
    )
    is_content = 2 * forest.below(forest.chars * is_target) > forest.below(forest.chars)
    matches_parent = (is_content == is_content[forest.parent]) & (
        np.arange(forest.size) != forest.root
    )
    type_masks = np.stack([~is_text, is_text])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        unary, pairwise = ContentModel(weights.reshape(2, -1)).potentials(
            forest, features
        )
        marginals, agreement, log_partition = sum_product(forest, unary, pairwise)
        gradient = np.column_stack(
            [
                (type_masks * (marginals - is_content)) @ features,
                type_masks @ (agreement - matches_parent),
            ]
        )
        loss = log_partition - unary @ is_content - pairwise @ matches_parent
        return (
            loss + penalty * weights @ weights / 2,
            gradient.ravel() + penalty * weights,
        )

    return ContentModel(
        minimize(objective, np.zeros(2 * features.shape[1] + 2), steps).reshape(2, -1)
    )


def fit_content_model(
    pages: DataFrame,
    label: str | None = None,
    max_rows: int = 100,
    max_bytes: int = 4 * 2**20,
    practice: int = 630,
    penalty: float = 0.3,
    steps: int = 150,
) -> ContentModel:
    """Train on ``practice`` synthetic pages and a sample of ``pages``, which must have an ``html`` column.

    ``label`` names a column containing each page's main text, with blocks separated by a blank line; rows with a
    null label are skipped. Without it, pages that have an ``article`` element are labelled from their markup. The
    sample is limited to ``max_rows`` distinct pages and ``max_bytes``, and may be empty.
    """
    if label:
        labelled = pages.select("html", col(label).alias("text")).where(
            "text IS NOT NULL"
        )
    else:
        article_pages = pages.where(col("html").contains("<article"))
        labelled = article_pages.select("html", lit(None).cast("string").alias("text"))
    sample = bounded_sample(labelled, "html", max_rows, max_bytes)
    examples = [*zip(*sample.to_pydict().values()), *generate_synthetic_pages(practice)]
    return _train(examples or [("", "")], penalty, steps)
