"""A page's tag path tree, with text and punctuation totals for each path and its neighbourhood."""

from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Container tags, which group blocks, and heading tags.
CONTAINERS = frozenset(
    "article section main div td center header footer nav aside form dialog details".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_PUNCTUATION = ".,;:!?。、，！？"

# Per-level decay factor for propagating a container's totals to its parent or child containers.
_CARRY = 0.3

# Minimum fraction of its parent's text that an element needs to be considered dominant.
_DOMINANT_FRACTION = 0.6

# Minimum prose length for a headline to count as an article's, and maximum length of a name or date.
_MIN_ARTICLE_CHARS = 200
_MAX_BYLINE_CHARS = 40


class Totals(NamedTuple):
    """Counts of blocks, non-link characters and punctuation marks."""

    blocks: float = 0
    chars: float = 0
    marks: float = 0

    def plus(self, other: "Totals", weight: float = 1) -> "Totals":
        """Return these totals plus ``other`` scaled by ``weight``."""
        blocks, chars, marks = other
        return Totals(
            self.blocks + weight * blocks,
            self.chars + weight * chars,
            self.marks + weight * marks,
        )


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of tags and classes from the root.

    ``article`` is the nearest enclosing article or main element. ``apart`` marks the path and its whole
    subtree as boilerplate, such as a sidebar.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    article: "TagPath | None" = None
    anonymous: bool = False
    apart: bool = False
    children: dict = field(default_factory=dict)
    n_elements: int = 0
    link_chars: int = 0
    own: Totals = Totals()
    inside: Totals = Totals()
    held: Totals = Totals()
    below: Totals = Totals()

    def add_block(self, text: str, link_chars: int) -> None:
        """Add a text block to this path's totals. Link text in a heading counts as regular text."""
        link_chars = 0 if self.tag in HEADINGS else min(link_chars, len(text))
        self.own = self.own.plus(
            Totals(1, len(text) - link_chars, sum(map(text.count, _PUNCTUATION)))
        )
        self.link_chars += link_chars

    def outwards(self) -> Iterator["TagPath"]:
        """Yield this path and then its ancestors, up to the root."""
        path = self
        while path:
            yield path
            path = path.parent

    def inwards(self, without: Container["TagPath"] = ()) -> list["TagPath"]:
        """Return this path and its descendants breadth-first, skipping boilerplate and subtrees in ``without``."""
        paths = [self]
        for path in paths:
            paths += [
                child
                for child in path.children.values()
                if not child.apart and child not in without
            ]
        return paths

    def container(self) -> "TagPath":
        """Return the enclosing article, or else the nearest container that occurs only once on the page."""
        path = self.article if self.article and self.article.tag == "article" else self
        while path.parent and path is not self.article and not path.is_container():
            path = path.parent
        return path

    def is_container(self) -> bool:
        """Return whether this is a unique container. A classless layout element must dominate its parent's text."""
        is_dominant = (
            self.inside.blocks > 1
            and self.inside.chars >= _DOMINANT_FRACTION * self.parent.inside.chars
        )
        return (
            self.tag in CONTAINERS
            and self.n_elements == 1
            and (is_dominant or not self.anonymous)
        )

    def near(self) -> Totals:
        """Return the neighbourhood totals: a weighted sum over this path's container and its parent container.

        For a heading, nested containers are included too.
        """
        container = self.container()
        if self.tag == "h1" and container is self.article:
            return container.inside
        totals = (
            container.held.plus(container.parent.container().held, _CARRY)
            if container.parent
            else container.held
        )
        return totals.plus(container.below) if self.tag in HEADINGS else totals


def find_candidate_paths(root: TagPath) -> list[TagPath]:
    """Aggregate totals over the tree and return the non-empty paths that may be content."""
    _unmark_article_wrappers(root)
    _mark_main_article(root)
    paths = root.inwards()
    for path in reversed(paths):
        path.inside = path.inside.plus(path.own)
        if path.parent:
            path.parent.inside = path.parent.inside.plus(path.inside)
    candidates = [path for path in paths if path.own.blocks]
    for path in candidates:
        container, weight = path.container(), 1.0
        container.held = container.held.plus(path.own)
        while container.parent:
            container = container.parent.container()
            weight = weight * _CARRY
            container.below = container.below.plus(path.own, weight)
    return candidates


def _find_headlines(paths: list[TagPath]) -> list[TagPath]:
    return [path for path in paths if path.tag == "h1" and path.own.blocks]


def _count_prose_chars(paths: list[TagPath]) -> Counter:
    """Count characters outside headings and links in each path's subtree. ``paths`` must list parents first."""
    char_counts = Counter()
    for path in reversed(paths):
        char_counts[path] += 0 if path.tag in HEADINGS else path.own.chars
        char_counts[path.parent] += char_counts[path]
    return char_counts


def _unmark_article_wrappers(root: TagPath) -> None:
    """Clear the boilerplate flag on elements that contain the headline and the most prose.

    A form, or an element with a class like "sidebar-right", may just be a wrapper around the article.
    """
    subtrees = [root.inwards()]
    if _find_headlines(subtrees[0]):
        return
    for paths in subtrees:
        subtrees += [
            child.inwards()
            for path in paths
            for child in path.children.values()
            if child.apart
        ]
    sizes = {
        paths[0]: _count_prose_chars(paths)[paths[0]]
        for paths in subtrees
        if paths[0] is root or _find_headlines(paths)
    }
    wrapper = max(sizes, key=sizes.get)
    if sizes[wrapper] >= _MIN_ARTICLE_CHARS:
        for path in wrapper.outwards():
            path.apart = False


def _mark_main_article(root: TagPath) -> None:
    """Mark the headline's container as the main article, and comments and teasers of any length as boilerplate."""
    paths = root.inwards()
    list_entries = _find_comments_and_teasers(paths)
    article = _find_article_container(paths, list_entries)
    if article is None:
        return
    article_paths = set(
        article.inwards(
            without={entry for entry in list_entries if entry.tag == "article"}
        )
    )
    ancestors = set(article.outwards())
    for path in paths:
        path.article = article if path in article_paths else None
        path.apart = (
            path in list_entries and path not in article_paths and path not in ancestors
        )


def _find_article_container(
    paths: list[TagPath], list_entries: set[TagPath]
) -> TagPath | None:
    """Find the article enclosing the headline, or else the smallest element containing it and most non-list prose."""
    prose_chars = _count_prose_chars(paths)
    headline = max(
        _find_headlines(paths),
        key=lambda path: (path.article is not None, prose_chars[path.parent]),
        default=None,
    )
    if headline is None:
        return None
    if headline.article and headline.article.tag == "article":
        article = headline.article
    else:
        non_list_chars = _count_prose_chars(paths[0].inwards(list_entries))
        ancestors = list(headline.outwards())
        # An explicit article or main element takes precedence over a headline outside it, which may be the site name.
        if any(
            path.article is path and non_list_chars[path] and path not in ancestors
            for path in paths
        ):
            return None
        min_chars = _DOMINANT_FRACTION * non_list_chars[headline.article or paths[0]]
        article = next(path for path in ancestors if non_list_chars[path] >= min_chars)
    return (
        article
        if _count_prose_chars(article.inwards(list_entries))[article]
        >= _MIN_ARTICLE_CHARS
        else None
    )


def _find_comments_and_teasers(paths: list[TagPath]) -> set[TagPath]:
    """Find the entries of comment and teaser lists: sibling articles, or repeated elements with a byline."""
    article_counts = Counter(path.parent for path in paths if path.tag == "article")

    def is_list_entry(path: TagPath) -> bool:
        if path.tag not in ("div", "li") or path.n_elements < 2:
            return path.tag == "article" and article_counts[path.parent] > 1
        parts = [
            part
            for part in path.inwards()
            if part.own.blocks >= path.n_elements and part.tag not in ("h2", "h3")
        ]
        return len(parts) > 1 and any(
            part.own.chars <= _MAX_BYLINE_CHARS * part.own.blocks for part in parts
        )

    return set(filter(is_list_entry, paths))
