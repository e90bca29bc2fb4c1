"""DOM node features for the content model: markup, text statistics and position. No lexical features are used.

Positional features use a few terms. A *frame* is an element whose tag or name suggests boilerplate, and a *remark* is
a small, comment-like container that starts with a line about as long as a name. A page's *core* is the smallest
container with most of the prose, down-weighting frames and remarks. Its *story* is the nearest element enclosing the
core that is marked as an article or has a title. These heuristics are only features: the model learns their weights.
"""

import enum
from typing import NamedTuple

import numpy as np

from tripledger.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tripledger.llm.dom import CONTENT_HINT, HINT_WORDS, Forest, NodeKind
from tripledger.llm.tree_model import FeaturizedTrees, Trees

_LINK_DENSITY_BINS = (0.05, 0.3, 0.6, 0.9)
_LENGTH_BINS = (1, 25, 80, 250, 1000)
_CONTAINER_KINDS = (
    NodeKind.BOX,
    NodeKind.ARTICLE,
    NodeKind.MAIN,
    NodeKind.TABLE,
    NodeKind.FORM,
)

# Prose weight per enclosing frame, prose weight in an article or under a title, and the core's minimum weight share.
_FRAME_WEIGHT = 0.001
_STORY_WEIGHT = 8.0
_CORE_SHARE = 0.6
_REMARK_BLOCKS = 5


class _Region(enum.IntEnum):
    AROUND_CORE, IN_CORE, IN_STORY, BESIDE_CORE, BESIDE_STORY, ELSEWHERE = range(6)


class _Feature(NamedTuple):
    """A categorical feature with one value per node and cardinality ``size``."""

    values: np.ndarray
    size: int = 2


def extract_features(forest: Forest) -> FeaturizedTrees:
    """Return the pages' DOM trees with features for every node."""
    nodes = _NodeStats(forest)
    trees = nodes.trees
    kinds = nodes.kinds
    parents = nodes.trees.parents
    core, story = nodes.core_and_story()
    regions = _places(trees, core, story)

    is_story_heading = (
        (kinds == NodeKind.HEADING)
        & (nodes.before == nodes.before[story])
        & (nodes.depths[story] > 0)
    )
    contains_title = _Feature(
        trees.sum_below(
            (nodes.is_title | is_story_heading) & (regions <= _Region.IN_STORY)
        )
        > 0
    )
    # A frame may just be a wrapper around the title, the core or a whole story.
    wrapper_type = np.where(
        regions == _Region.AROUND_CORE,
        2 + (nodes.numbers < story),
        contains_title.values,
    )
    frame_role = _Feature(wrapper_type * nodes.is_frame, 4)
    kind = _Feature(kinds, len(NodeKind))
    region = _Feature(regions, len(_Region))
    is_box = _Feature(kinds == NodeKind.BOX)
    link_density = _bucketize(
        nodes.link_share * (regions != _Region.AROUND_CORE), _LINK_DENSITY_BINS
    )
    relative_to_lead = nodes.place_beside(nodes.lead())
    features, n_weights = _index_feature_crosses(
        [kind],
        [region],
        [_Feature(nodes.is_frame), frame_role],
        [kind, region],
        [kind, link_density],
        [kind, frame_role],
        [_Feature(kinds == NodeKind.TEXT), _Feature(kinds[parents], len(NodeKind))],
        [
            _Feature(nodes.frames_above > nodes.frames_above[core]),
            region,
            contains_title,
        ],
        [_Feature(nodes.in_article), _Feature(nodes.in_article[core]), region],
        [is_box, region, link_density],
        [
            is_box,
            region,
            _Feature(nodes.depths[story] > 0),
            _Feature(nodes.has_title[parents]),
        ],
        [is_box, region, _bucketize(nodes.below, _LENGTH_BINS)],
        [
            is_box,
            nodes.place_beside(nodes.first(contains_title.values & nodes.is_title)),
        ],
        [is_box, relative_to_lead, _Feature(nodes.depths == 1)],
        [
            is_box,
            _Feature(nodes.has_paragraphs),
            _Feature(nodes.has_paragraphs[parents]),
        ],
        [
            is_box,
            relative_to_lead,
            _Feature(trees.sum_below(nodes.is_link) > 0),
            _Feature(nodes.branches),
        ],
        [is_box, relative_to_lead, region, _Feature(nodes.has_paragraphs[parents])],
        [
            is_box,
            relative_to_lead,
            _Feature(2 * trees.sum_below(nodes.chars * nodes.in_remark) > nodes.below),
        ],
        *(
            [_Feature(nodes.hints >> bit & 1), frame_role]
            for bit in range(len(HINT_WORDS))
        ),
    )

    # A plain wrapper or text node that holds all of its parent's text adds no information, however deeply it is nested.
    is_plain = np.isin(kinds, (NodeKind.BOX, NodeKind.TABLE, NodeKind.TEXT)) & (
        nodes.hints == 0
    )
    tied_to_parent = (
        is_plain & (nodes.below == nodes.below[parents]) & (nodes.depths > 1)
    )
    return FeaturizedTrees(
        trees,
        features,
        n_weights,
        nodes.chars / np.maximum(nodes.below[nodes.root], 1),
        tied_to_parent,
    )


class _NodeStats:
    """Per-node statistics stored as arrays. Node lookups fall back to the page root when there is no match."""

    def __init__(self, forest: Forest):
        parents, self.depths, self.kinds, self.hints, self.chars, link_chars = np.array(
            forest.nodes
        ).T
        self.trees = Trees(parents, self.depths)
        self.numbers = np.arange(len(parents))
        self.page = offsets_to_row_indices(np.array([*forest.roots, len(parents)]))
        trees, kinds = self.trees, self.kinds
        self.root = trees.roots[self.page]
        self.below, self.before = (
            trees.sum_below(self.chars),
            lengths_to_offsets(self.chars)[:-1],
        )
        self.link_share = trees.sum_below(link_chars) / np.maximum(self.below, 1)
        self.is_link = self.link_share >= _LINK_DENSITY_BINS[-1]
        self.is_container = np.isin(kinds, _CONTAINER_KINDS)
        self.branches = self.is_container & (self._sum_of_children(self.below > 0) > 1)

        self.is_frame = (kinds >= NodeKind.HEADER) | (self.hints > CONTENT_HINT)
        self.is_article = (
            np.isin(kinds, (NodeKind.ARTICLE, NodeKind.MAIN))
            | (self.hints == CONTENT_HINT)
        ) & ~self.is_frame
        self.is_title = (kinds == NodeKind.TITLE) & ~self.is_link
        self.has_title = (self._sum_of_children(self.is_title) > 0) & ~self.is_frame
        self.has_paragraphs = self._sum_of_children(kinds == NodeKind.PARAGRAPH) > 0
        is_name_like = (
            np.isin(kinds, (NodeKind.TEXT, NodeKind.BOX))
            & (self.below > 0)
            & (self.below < _LENGTH_BINS[1])
        )
        starts_with_name = (
            self._sum_of_children(is_name_like & (self.before == self.before[parents]))
            > 0
        )
        has_few_blocks = trees.sum_below(kinds == NodeKind.TEXT) <= _REMARK_BLOCKS
        self.in_remark = (
            trees.sum_above(
                self.branches & starts_with_name & has_few_blocks & ~self.is_article
            )
            > 0
        )
        # Names like "has-sidebar" can misclassify a wrapper around a titled story and much of the page as a frame.
        contains_story = trees.sum_below(self.has_title | (kinds == NodeKind.MAIN)) > 0
        self.frames_above = trees.sum_above(
            self.is_frame & ~(contains_story & (4 * self.below > self.below[self.root]))
        )
        self.in_article = trees.sum_above(self.is_article) > 0

        story_signals = (
            trees.sum_above(mask) > 0
            for mask in (self.is_article, self.has_title, kinds == NodeKind.ARTICLE)
        )
        weights = _FRAME_WEIGHT**self.frames_above * _STORY_WEIGHT ** (
            sum(story_signals) - self.in_remark
        )
        self.prose = trees.sum_below((self.chars - link_chars) * weights)

    def core_and_story(self) -> tuple[np.ndarray, np.ndarray]:
        """For each node, return the indices of its page's core and story nodes."""
        has_most_prose = self.prose > _CORE_SHARE * self.prose[self.root]
        is_story_candidate = self.is_article | self.has_title
        core = self._last(
            has_most_prose & (self.branches | self.is_container & is_story_candidate)
        )
        is_complete = (self.kinds == NodeKind.ARTICLE) | (
            self.trees.sum_below(self.kinds == NodeKind.TITLE) > 0
        )
        complete_story = self._last(has_most_prose & is_story_candidate & is_complete)
        return core, np.where(
            complete_story != self.root,
            complete_story,
            self._last(has_most_prose & is_story_candidate),
        )

    def lead(self) -> np.ndarray:
        """For each node, return its page's container with the most prose, excluding nested branching containers."""
        direct_prose = self._sum_of_children(
            self.prose * (self.trees.sum_below(self.branches) == 0)
        )
        direct_prose *= self.is_container | (self.depths == 0)
        return self.first(
            direct_prose
            == np.maximum.reduceat(direct_prose, self.trees.roots)[self.page]
        )

    def first(self, mask: np.ndarray) -> np.ndarray:
        """For each node, return the index of the first node in its page where ``mask`` is true."""
        first_indices = np.minimum.reduceat(
            np.where(mask, self.numbers, len(mask)), self.trees.roots
        )[self.page]
        return np.where(first_indices < len(mask), first_indices, self.root)

    def place_beside(self, targets: np.ndarray) -> _Feature:
        """Classify nodes as enclosing, inside, before or after their page's target; a root target is its own class."""
        is_target = self.numbers == targets
        conditions = [
            targets == self.root,
            self.trees.sum_below(is_target) > 0,
            self.trees.sum_above(is_target) > 0,
        ]
        return _Feature(
            np.select([*conditions, self.numbers < targets], range(4), 4), 5
        )

    def _last(self, mask: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.maximum.reduceat(self.numbers * mask, self.trees.roots)[self.page],
            self.root,
        )

    def _sum_of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.trees.parents, values * (self.depths > 0), len(values))


def _bucketize(values: np.ndarray, edges: tuple[float, ...]) -> _Feature:
    return _Feature(np.searchsorted(edges, values, "right"), len(edges) + 1)


def _index_feature_crosses(*crosses: list[_Feature]) -> tuple[np.ndarray, int]:
    """Index every value combination of each feature cross. Return the nodes' weight indices and the weight count."""
    shapes = [[feature.size for feature in cross] for cross in crosses]
    offsets = lengths_to_offsets(np.array([np.prod(shape) for shape in shapes]))
    flat_indices = [
        np.ravel_multi_index([feature.values for feature in cross], shape)
        for cross, shape in zip(crosses, shapes)
    ]
    return np.stack(flat_indices) + offsets[:-1, None], int(offsets[-1])


def _places(trees: Trees, core: np.ndarray, story: np.ndarray) -> np.ndarray:
    node_indices = np.arange(len(core))
    has_story = trees.parents[story] != story
    conditions = {
        _Region.AROUND_CORE: trees.sum_below(node_indices == core) > 0,
        _Region.IN_CORE: trees.sum_above(node_indices == core) > 0,
        _Region.IN_STORY: has_story & (trees.sum_above(node_indices == story) > 0),
        _Region.BESIDE_CORE: ~has_story & (trees.parents == trees.parents[core]),
        _Region.BESIDE_STORY: has_story & (trees.parents == trees.parents[story]),
    }
    return np.select(list(conditions.values()), list(conditions), _Region.ELSEWHERE)
