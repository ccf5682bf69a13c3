"""Parse HTML pages into block-level DOM trees and compute numeric features for each node."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

# In a labelled page, this attribute marks whether an element's text is main text: "yes" or "no".
LABEL_ATTRIBUTE = "data-main-text"

# Keywords in tag names, ids, classes and roles that hint at an element's purpose.
HINTS = {
    "content": "article main content entry post story text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar logo hdr",
    "footer": "footer contentinfo copyright colophon foot ftr legal",
    "sidebar": "aside sidebar side complementary widget related recommended popular trending rail",
    "notice": "dialog cookie cookies consent gdpr notice alert modal popup newsletter subscribe",
    "advert": "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo banner",
    "form": "form search login signup share sharing social",
    "comments": "comment comments reply replies discussion responses feedback",
}
# Prefixes and suffixes joined to a hint without a separator, as in "commentlist" or "sitefooter".
HINT_AFFIXES = "area bar block body bottom box left list main page right section site top user wrap"
# Tags grouped by structural role.
TAG_GROUPS = {
    "run": "#text",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dt dd",
    "list": "ul ol dl menu",
    "cell": "table thead tbody tfoot tr td th caption",
    "quotation": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "box": "body div section center details summary fieldset address hgroup hr",
    "frame": "nav header footer aside form dialog",
}

_TAG_TO_GROUP = {
    tag: n for n, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_WORD_TO_HINT = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
_WORD_TO_HINT = {
    compound: hint
    for word, hint in _WORD_TO_HINT.items()
    for affix in HINT_AFFIXES.split()
    for compound in (affix + word, word + affix)
} | _WORD_TO_HINT
_SKIPPED_TAGS = {
    "script",
    "style",
    "noscript",
    "template",
    "title",
    "svg",
    "iframe",
    "object",
    "video",
}
_SKIPPED_TAGS |= {"audio", "canvas", "button", "select", "textarea", "label"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}
_ATTRIBUTE_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-comments" or "tag-social" describe an element's state, not its purpose.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integers with thousands of digits, so long character references are truncated.
# This is safe because eight significant digits are still outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_PARENT, _END, _DEPTH, _GROUP, _HINTS, _STYLE, _LABEL, _LINKED = range(8)


class DomForest:
    """Block-level nodes for a batch of pages, in document order, with one root per page.

    Only leaves have ``texts``: bare text between blocks becomes its own node.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[list[int]] = []
        self.texts: list[str] = []
        for page in pages:
            _TreeBuilder(nodes, self.texts).read(page)
        columns = np.array(nodes, np.int64).reshape(-1, 8).T
        self.parent, self.end, self.depth, self.group, self.hints = columns[:_STYLE]
        self.style, self.label, self.linked = columns[_STYLE:]
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1
        self.chars = np.array([len(text) for text in self.texts], np.int64)

    def is_a(self, group: str) -> np.ndarray:
        return self.group == list(TAG_GROUPS).index(group)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parent, values * (self.depth > 0), len(values))


def node_features(forest: DomForest) -> dict[str, np.ndarray]:
    """Compute tag, attribute hint, depth, text density, sibling and position features per node."""
    parent = forest.parent
    root = forest.roots[forest.page]
    ones = np.ones(len(forest.parent))
    chars = forest.below(forest.chars)
    n_nodes = forest.below(ones)
    page_share = chars / (chars[root] + 1)
    link_share = forest.below(forest.linked) / (chars + 1)
    prose = forest.of_children((forest.chars - forest.linked).clip(0))
    prose_rank = prose / (np.maximum.reduceat(prose, forest.roots)[forest.page] + 1)
    titles = forest.below(forest.is_a("title"))
    articles = forest.below(forest.is_a("article"))
    sibling_titles = forest.of_children(forest.is_a("title"))[parent]
    titles_before = np.cumsum(forest.is_a("title"))
    _, style_group, n_similar = np.unique(
        parent << 20 | forest.style, False, True, True
    )
    n_similar = np.where(
        forest.is_a("paragraph") | (n_nodes == 1), 1, n_similar[style_group]
    )
    # A class such as "sidebar-on" on an ancestor of the title describes the page, not the element.
    is_wrapper = (titles > 0) & (forest.below(forest.is_a("paragraph")) > 0)
    is_wrapper &= ~forest.is_a("frame") | (page_share > 0.9)
    within_boilerplate = forest.above((forest.hints > 1) & ~is_wrapper)
    # Exclude links and hinted boilerplate so that long comments do not outweigh a short article.
    plain = (forest.chars - forest.linked) * (within_boilerplate == 0)
    plain_chars = forest.below(plain)
    plain_prose = forest.of_children(plain)
    plain_rank = plain_prose / (
        np.maximum.reduceat(plain_prose, forest.roots)[forest.page] + 1
    )
    content_chars = forest.below(plain * (forest.above(forest.hints & 1) > 0))
    # A node's page region is its outermost ancestor (or itself) that contains no title.
    region = forest.above(np.arange(len(ones)) * ((titles == 0) & (titles[parent] > 0)))
    region = region.astype(np.int64)
    features = {
        "depth": forest.depth,
        "chars": chars,
        "n_nodes": n_nodes,
        "density": chars / n_nodes,
        "page_share": page_share,
        "link_share": link_share,
        "prose_rank": prose_rank,
        "holds_densest": forest.below(prose_rank > 0.95) > 0,
        "within_densest": forest.above(prose_rank > 0.95),
        "titles": titles,
        "follows_title": titles_before - titles_before[root],
        "articles": articles,
        "page_articles": articles[root],
        "within_article": forest.above(forest.is_a("article")),
        "within_titled_article": forest.above(forest.is_a("article") & (titles > 0)),
        "within_repeated": forest.above((n_similar > 1) & (titles == 0)),
        "within_clutter": within_boilerplate,
        "plain_chars": plain_chars,
        "plain_share": plain_chars / (plain_chars[root] + 1),
        "within_plainest": forest.above(plain_rank > 0.95),
        "content_share": content_chars / (plain_chars + 1),
        "page_content_share": content_chars[root] / (plain_chars[root] + 1),
        "steps_from_title": forest.above(titles == 0),
        "n_siblings": forest.of_children(ones)[parent],
        "n_alike_siblings": n_similar,
        "sibling_paragraphs": forest.of_children(forest.is_a("paragraph"))[parent],
        "sibling_title": sibling_titles,
        "sibling_share": chars / (chars[parent] + 1),
        "sibling_prose_rank": prose_rank[parent],
        "sibling_link_share": link_share[parent],
        "parent_page_share": page_share[parent],
        "parent_alike_siblings": n_similar[parent],
        "parent_first_chars": chars[np.minimum(parent + 1, len(ones) - 1)],
        "region_share": np.where(region, page_share[region], -1),
        "region_link_share": np.where(region, link_share[region], -1),
        "region_holds_densest": np.where(
            region, forest.below(prose_rank > 0.95)[region], -1
        ),
        "region_beside_title": np.where(region, sibling_titles[region], -1),
    }
    features |= {f"is_{group}": forest.is_a(group) for group in TAG_GROUPS}
    for bit, hint in enumerate(HINTS):
        features[hint] = has_hint = forest.hints >> bit & 1
        features[f"within_{hint}"] = forest.above(
            has_hint & (~is_wrapper | (hint == "content"))
        )
    return features


class _TreeBuilder(HTMLParser):
    """HTML parser that appends one page's nodes to shared lists and closes any unclosed tags."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        super().__init__(convert_charrefs=True)
        self._nodes, self._texts = nodes, texts
        # One entry per open element: (tag, node that owns its text, whether it is skipped).
        self._stack = [("", len(nodes), False)]
        self._n_open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked, self._in_link = 0, False
        nodes.append([len(nodes), 0, 0, _TAG_TO_GROUP["body"], 0, 0, 0, 0])
        texts.append("")

    def read(self, page: str) -> None:
        # Treat marked sections as comments, as browsers do; unknown ones would abort the parser.
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", page.replace("<![", "<! [")))
        self.close()
        while self._stack:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _TAG_TO_GROUP
        attributes = dict(attrs)
        while is_block and self._stack[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._pop()
        _, parent, is_skipped = self._stack[-1]
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not is_skipped:
                self._pending.append(" ")
        elif (
            is_skipped
            or tag in _SKIPPED_TAGS
            or (attrs and _is_hidden(tag, attributes))
        ):
            self._push(tag, parent, True)
        elif is_block:
            self._flush(parent, is_last=False)
            self._push(tag, self._add(parent, tag, attributes), False)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if open_count := self._n_open[tag]:
            while self._n_open[tag] == open_count:
                self._pop()
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._stack[-1][2]:
            self._pending.append(data)
            self._linked += self._in_link * len(data)

    def _push(self, tag: str, node: int, is_skipped: bool) -> None:
        self._stack.append((tag, node, is_skipped))
        self._n_open[tag] += 1

    def _pop(self) -> None:
        tag, node, is_skipped = self._stack.pop()
        self._n_open[tag] -= 1
        if not is_skipped:
            self._flush(node, is_last=True)
            self._nodes[node][_END] = len(self._nodes)

    def _add(self, parent: int, tag: str, attributes: dict[str, str | None]) -> int:
        parent_row = self._nodes[parent]
        hints = _WORD_TO_HINT.get(tag, 0)
        style = _TAG_TO_GROUP[tag]
        label = parent_row[_LABEL]
        if attributes:
            names = " ".join(
                attributes.get(name) or "" for name in ("id", "class", "role")
            )
            hints |= _hint_bitmask(names) if tag != "body" else 0
            style += len(TAG_GROUPS) * (
                sum((attributes.get("class") or "").encode()) % 65521
            )
            label = {"yes": 1, "no": 0}.get(attributes.get(LABEL_ATTRIBUTE), label)
        end = len(self._nodes) + 1
        self._nodes.append(
            [
                parent,
                end,
                parent_row[_DEPTH] + 1,
                _TAG_TO_GROUP[tag],
                hints,
                style,
                label,
                0,
            ]
        )
        self._texts.append("")
        return end - 1

    def _flush(self, node: int, is_last: bool) -> None:
        if text := " ".join("".join(self._pending).split()):
            is_leaf = (
                is_last and node == len(self._nodes) - 1 and self._nodes[node][_DEPTH]
            )
            leaf = node if is_leaf else self._add(node, "#text", {})
            self._texts[leaf], self._nodes[leaf][_LINKED] = text, min(
                self._linked, len(text)
            )
        self._pending, self._linked = [], 0


@lru_cache(maxsize=4096)
def _hint_bitmask(names: str) -> int:
    words = _ATTRIBUTE_WORDS.findall(_STATE_CLASS.sub("", names))
    return sum({_WORD_TO_HINT.get(word.lower(), 0) for word in words})


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether the element is hidden by an attribute or inline style.

    ``html`` and ``body`` are exempt because pages often hide them until a script has run.
    """
    is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
        attributes.get("style") or ""
    )
    return bool(is_hidden) and tag not in ("html", "body")
