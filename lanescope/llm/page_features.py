"""Node features for the tree model, derived from markup, subtree text and position in the page."""

import re
from collections.abc import Callable, Sequence

import numpy as np

from lanescope.llm.page_tree import TEXT_TAG, PageTrees
from lanescope.llm.tree_model import Forest, FeaturizedForest

# HTML tags grouped by their role in a page.
TAG_GROUPS = {
    "text": TEXT_TAG,
    "page": "#page html body",
    "main": "main",
    "article": "article",
    "division": "div section center",
    "header": "header hgroup",
    "furniture": "nav aside footer form dialog menu fieldset label address",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "display": "blockquote pre figure figcaption",
    "list": "ul ol dl table",
    "entry": "li dt dd thead tbody tfoot tr td th caption",
}

# Keywords found in class, role and id attributes, grouped by the kind of element they usually indicate.
NAME_GROUPS = {
    "content": "article content entry post story main body text prose",
    "header": "header head top",
    "furniture": (
        "nav navbar navigation menu breadcrumb crumb pagination pager toolbar topbar masthead skip "
        "footer foot contentinfo copyright legal colophon "
        "sidebar side aside rail widget complementary related recommended popular trending teaser "
        "ad adv advert advertisement advertising adsbygoogle banner sponsor sponsored promo promotion "
        "cookie consent gdpr notice alert popup modal overlay dialog paywall disclaimer "
        "share sharing social newsletter subscribe signup login search form "
        "comment reply replies respond response discussion disqus thread feedback "
        "byline meta tag"
    ),
}

# Common phrases in notices and boilerplate labels. Matched against short blocks only.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:cookies?|privacy|rights reserved|subscribe|newsletter|sign (?:up|in)|log ?in|advert\w*|sponsored"
    r"|share|related|read more|comments?|repl(?:y|ies)|wrote|says)\b"
)
_SHORT_BLOCK_LENGTH = 160


def observe(trees: PageTrees) -> FeaturizedForest:
    """Build the forest for a batch of pages, with features in the range [0, 1] for every node."""
    nodes = _NodeProperties(trees)
    features = [
        *nodes.markup_features(),
        *nodes.text_features(),
        *nodes.outline_features(),
    ]
    features += [*nodes.sibling_features(), *nodes.place_features()]
    return FeaturizedForest(
        nodes.forest,
        np.array(features, dtype=np.float32),
        _ratio(nodes.chars, nodes.of_page(nodes.chars)),
    )


class _NodeProperties:
    """Node properties, stored as one array per property. Text counts are aggregated over each node's subtree."""

    def __init__(self, trees: PageTrees):
        self.trees = trees
        self.count = len(trees.tags)
        self.depths = np.array(trees.depths)
        self.forest = forest = Forest(np.array(trees.parents), self.depths)
        self.parents = np.maximum(forest.parents, forest.roots[forest.tree_of])
        self.tag = _build_group_masks(trees.tags, TAG_GROUPS, lambda name: {name})
        self.named = _build_group_masks(trees.names, NAME_GROUPS, _tokenize_names)
        self.furniture = self.tag["furniture"] | self.named["furniture"]
        self.marked_as_content = (
            self.tag["article"] | self.tag["main"] | self.named["content"]
        )
        self.in_article = forest.any_above(self.marked_as_content)

        text_lengths = np.fromiter(
            map(len, trees.texts), dtype=np.int64, count=self.count
        )
        self.own_prose = text_lengths - np.array(trees.link_chars)
        self.chars, self.prose, self.blocks = map(
            forest.sum_below, (text_lengths, self.own_prose, self.tag["text"])
        )
        self.linked = _ratio(self.chars - self.prose, self.chars)
        self.headline, self.surely_headline = self._headline()

    def holds(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.sum_below(mask) > 0

    def of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self.forest.roots][self.forest.tree_of]

    def follows(self, mask: np.ndarray) -> np.ndarray:
        n_preceding = np.cumsum(mask) - mask
        return n_preceding > self.of_page(n_preceding)

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * (self.depths > 0), self.count)

    def share_of_blocks(self, predicate: Callable[[str], object]) -> np.ndarray:
        matches = np.fromiter(
            (bool(text and predicate(text)) for text in self.trees.texts),
            dtype=bool,
            count=self.count,
        )
        return _ratio(self.forest.sum_below(matches), self.blocks)

    def markup_features(self) -> list[np.ndarray]:
        """Return tag and class/role/id features for each node and its parent."""
        has_names = np.fromiter(
            map(bool, self.trees.names), dtype=bool, count=self.count
        )
        parent_tag_masks = [
            self.tag[group]
            for group in ("page", "article", "division", "header", "list", "entry")
        ]
        node_features = [
            np.ones(self.count),
            *self.tag.values(),
            *self.named.values(),
            self.furniture,
            has_names,
        ]
        return node_features + [
            feature[self.parents] for feature in (*parent_tag_masks, self.in_article)
        ]

    def text_features(self) -> list[np.ndarray]:
        """Return features for subtree text length, link density, and the fraction of boilerplate and sentence blocks."""
        boilerplate_ratio = self.share_of_blocks(
            lambda text: len(text) < _SHORT_BLOCK_LENGTH
            and _BOILERPLATE_PATTERN.search(text.lower())
        )
        sentence_ratio = self.share_of_blocks(lambda text: text[-1] in ".!?")
        link_block_ratio = _ratio(
            self.forest.sum_below(self.tag["text"] & (self.linked > 0.6)), self.blocks
        )
        size_flags = [self.chars > limit for limit in (0, 20, 60, 200, 800)] + [
            self.blocks > limit for limit in (1, 3, 10)
        ]
        return [
            *size_flags,
            self.linked,
            self.linked > 0.5,
            self.linked > 0.9,
            link_block_ratio,
            boilerplate_ratio,
            boilerplate_ratio > 0,
            sentence_ratio,
        ]

    def outline_features(self) -> list[np.ndarray]:
        """Return features for a container's leading and trailing text blocks and whether it has form controls.

        These help when attributes give no hint: comments start with a short byline, teasers with a link, and forms have fields.
        """
        has_controls = (
            np.bincount(
                np.array(self.trees.controls, dtype=np.int64), minlength=self.count
            )
            > 0
        )
        is_container = (
            self.tag["division"]
            | self.tag["list"]
            | self.tag["entry"]
            | self.tag["article"]
        )
        is_secondary = is_container & (self.blocks > 1) & ~self.holds(self.headline)
        features = [
            has_controls & (self.blocks <= 3),
            self.holds(has_controls),
            is_secondary & self.holds(has_controls),
            is_secondary,
        ]

        in_heading, in_paragraph = (
            self.tag[group][self.parents] for group in ("heading", "paragraph")
        )
        block_masks = [
            in_heading,
            in_paragraph,
            self.linked > 0.9,
            ~in_heading & (self.chars < 25),
            self.chars > 80,
        ]
        block_nodes = np.append(np.flatnonzero(self.tag["text"]), 0)
        first_block = np.cumsum(self.tag["text"]) - self.tag["text"]
        for position in (
            first_block,
            first_block + 1,
            first_block + self.blocks.astype(np.int64) - 1,
        ):
            features += [
                is_secondary & mask[block_nodes.take(position, mode="clip")]
                for mask in block_masks
            ]
        ratios = [
            _ratio(self.forest.sum_below(self.tag["text"] & mask), self.blocks)
            for mask in block_masks
        ]
        return features + [is_secondary * ratio for ratio in ratios]

    def sibling_features(self) -> list[np.ndarray]:
        """Return features for siblings with the same tag and names: typically paragraphs, or comments if multi-block."""
        key_to_id: dict[tuple, int] = {}
        keys = zip(
            self.trees.parents,
            self.trees.tags,
            (names.rstrip("0123456789") for names in self.trees.names),
        )
        group_ids = np.fromiter(
            (key_to_id.setdefault(key, len(key_to_id)) for key in keys),
            dtype=np.int64,
            count=self.count,
        )
        is_repeated = (np.bincount(group_ids)[group_ids] > 1) & ~self.tag["page"]
        group_chars = np.bincount(group_ids, self.chars)[group_ids]
        group_ratio = np.where(
            self.tag["page"], 1, _ratio(group_chars, self.chars[self.parents])
        )
        is_record = is_repeated & (self.of_children(~self.tag["text"]) > 0)
        return [
            is_repeated,
            group_ratio,
            is_record,
            _ratio(self.of_children(is_record * self.chars), self.chars),
        ]

    def place_features(self) -> list[np.ndarray]:
        """Return position features relative to the headline, the lead paragraph and the node with the most paragraph text."""
        headline = self.headline
        in_boilerplate = self.forest.any_above(
            self.furniture & ~self.holds(self.surely_headline | self.tag["main"])
        )
        content_chars = self.forest.sum_below(self.own_prose * ~in_boilerplate)
        no_headline = ~self.of_page(self.holds(headline))
        is_multi_block = self.blocks > 1
        lead = self.forest.best(
            (self.follows(headline) | no_headline)
            & ~in_boilerplate
            & (self.own_prose >= 40)
        )
        body = self.forest.best(
            self.of_children(content_chars * (self.blocks == 1)) * is_multi_block
        )
        is_wrapper = ~self.furniture & (
            self.of_children(content_chars == content_chars[self.parents]) > 0
        )
        ratios = [
            _ratio(content_chars, self.of_page(content_chars)),
            _ratio(content_chars, self.prose),
        ]
        features = [
            in_boilerplate,
            is_wrapper,
            no_headline,
            self.chars == self.of_page(self.chars),
            *ratios,
        ]

        for landmark in (headline, lead, body):
            contains, after = self.holds(landmark), self.follows(landmark)
            features += [contains, after, self.of_page(contains) & ~contains & ~after]
        with_headline = self.holds(headline) | no_headline
        with_body = self.holds(body)
        regions = [
            self.forest.best(contains * (self.depths + 1))
            for contains in (
                with_headline & self.holds(lead) & is_multi_block,
                with_headline & with_body,
                with_body,
            )
        ]
        for region in (
            *regions,
            self.tag["article"] & ~in_boilerplate,
            self.marked_as_content & ~in_boilerplate,
        ):
            contains, inside = self.holds(region), self.forest.any_above(region)
            features += [
                region,
                contains & ~region,
                inside & ~region,
                self.of_page(contains) & ~contains & ~inside,
            ]
        return features

    def _headline(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of each page's most likely headline text node, and a mask of the high-confidence subset."""
        in_h1, in_heading = (
            self.tag["text"] & self.tag[group][self.parents]
            for group in ("headline", "heading")
        )
        matches_title = np.zeros(self.count, dtype=bool)
        for node in np.flatnonzero(in_h1 | in_heading):
            matches_title[node] = self.trees.titles[
                self.forest.tree_of[node]
            ].startswith(self.trees.texts[node])
        site_header = (self.tag["header"] | self.named["header"]) & ~self.in_article
        in_boilerplate = self.forest.any_above(
            (self.furniture | site_header) & (self.chars < self.of_page(self.chars))
        )
        nearby_prose = np.minimum(self.prose[self.parents[self.parents]] / 1000, 1)
        score = (
            5
            + 2 * matches_title
            + in_h1
            + self.in_article
            + 2 * nearby_prose
            - 2 * in_boilerplate
            - 2 * self.linked
        )
        headline = self.forest.best((in_h1 | matches_title) * score)
        return headline, headline & (matches_title | ~in_boilerplate)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _tokenize_names(names: str) -> set[str]:
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    return words | {word.removesuffix("s") for word in words}


def _build_group_masks(
    values: Sequence[str], groups: dict[str, str], tokenize: Callable
) -> dict[str, np.ndarray]:
    """Return a boolean mask per group, marking the values that contain one of its keywords."""
    value_to_index = {value: index for index, value in enumerate(dict.fromkeys(values))}
    token_sets = [tokenize(value) for value in value_to_index]
    indices = np.array([value_to_index[value] for value in values])
    keyword_sets = {group: set(keywords.split()) for group, keywords in groups.items()}
    return {
        group: np.array(
            [not tokens.isdisjoint(keyword_sets[group]) for tokens in token_sets]
        )[indices]
        for group in groups
    }
