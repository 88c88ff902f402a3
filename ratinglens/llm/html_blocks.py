"""Parse an HTML page into text blocks and aggregate text and punctuation counts per tag path."""

import re
from html import unescape
from typing import NamedTuple

from ratinglens.llm.html_paths import (
    CONTAINERS,
    HEADINGS,
    TagPath,
    find_candidate_paths,
)

TOTALS_TYPE = "struct<blocks: double, chars: double, marks: double>"
PAGE_TYPE = f"""struct<
    blocks: array<struct<path: int, text: string>>,
    paths: array<struct<in_article: boolean, link_chars: double, own: {TOTALS_TYPE}, near: {TOTALS_TYPE}>>
>"""

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>])
        (?:[^>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements grouped by their effect on text flow. All others are inline.
_BLOCKS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        "p pre blockquote address ul ol menu li dl dt dd table caption thead tbody tfoot tr th figure figcaption "
        "fieldset hgroup summary br hr".split()
    )
)
_IGNORED_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)

# These tags are used for page layout, so each occurrence without a class gets its own path segment.
_LAYOUT_TAGS = frozenset(["div", "tr", "td"])

# Maps a start tag to the open elements it implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer header form dialog menu button select label svg template object".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination header masthead footer contentinfo copyright sidebar complementary widget "
    "related share social notice cookie cookies consent alert popup modal newsletter subscribe signup "
    "comment comments reply replies discussion".split()
)
# In a class such as "has-sidebar" or "tag-cookies", the words after the modifier describe the article.
_MODIFIER_WORDS = frozenset("has with without no tag category".split())
# In a class such as "post-header", the header belongs to the article and contains its headline.
_ARTICLE_WORDS = frozenset("article post entry story content".split())
_ARTICLE_HEADER = "story header"

# Elements with these markers never wrap an article, so their text is skipped during parsing.
_NON_WRAPPER_MARKERS = frozenset(
    [_ARTICLE_HEADER, *"hidden header masthead footer aside dialog".split()]
)

# Browsers stop nesting elements at about this depth too; deeper text is kept.
_MAX_DEPTH = 512


class _Element(NamedTuple):
    """An open element. ``aside`` is the boilerplate marker (tag or word) that excludes its text, if any."""

    tag: str
    path: TagPath
    aside: str = ""
    in_link: bool = False


def parse_page(html: str) -> tuple[list, list]:
    """Parse a page into ``PAGE_TYPE``: its blocks in order, and each path's own and neighbourhood totals."""
    root = TagPath()
    blocks = _parse_blocks(html, root)
    path_indices = {
        path: index for index, path in enumerate(find_candidate_paths(root))
    }
    totals = [
        (path.article is not None, path.link_chars, path.own, path.near())
        for path in path_indices
    ]
    return [
        (path_indices[path], text) for path, text in blocks if path in path_indices
    ], totals


def _parse_blocks(html: str, root: TagPath) -> list[tuple[TagPath, str]]:
    """Return each block's path and text, building the path tree under ``root``. Tolerates malformed markup."""
    stack = [_Element("div", root)]
    blocks = []
    fragments = []
    link_chars = 0
    position = 0
    for markup in (*_MARKUP.finditer(html), None):
        current = stack[-1]
        fragment = html[position : markup.start() if markup else None]
        if fragment and not current.aside:
            fragments.append(_decode_entities(fragment))
            link_chars += current.in_link and len(fragments[-1].strip())
        tag = (markup["name"] or "").lower() if markup else "br"
        if tag in _BLOCKS and fragments:
            if text := " ".join("".join(fragments).split()):
                current.path.add_block(text, link_chars)
                blocks.append((current.path, text))
            fragments, link_chars = [], 0
        if markup and tag and tag not in _IGNORED_TAGS:
            if markup["closing"]:
                _close_element(
                    stack, {tag}, past_blocks=tag in _BLOCKS or tag in _BOILERPLATE_TAGS
                )
            else:
                _open_element(stack, tag, markup["attributes"])
        position = markup.end() if markup else position
    return blocks


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
    """
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def _close_element(
    stack: list[_Element], tags: set[str], past_blocks: bool = False
) -> bool:
    """Close the innermost open element matching ``tags`` and its descendants. Return whether one was closed."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return True
        if stack[depth].tag in _BLOCKS and not past_blocks:
            break
    return False


def _open_element(stack: list[_Element], tag: str, attribute_text: str) -> None:
    if tag in _BLOCKS:
        _close_element(stack, {"p", *HEADINGS})
    while tag in _IMPLIED_END_TAGS and _close_element(stack, _IMPLIED_END_TAGS[tag]):
        continue
    if len(stack) >= _MAX_DEPTH or (
        tag not in _BLOCKS and tag != "a" and attribute_text.endswith("/")
    ):
        return
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    parent = stack[-1]
    is_main = tag == "main" or attributes.get("role") == "main"
    in_article_header = parent.aside == _ARTICLE_HEADER or (
        parent.aside == "header" and parent.path.article
    )
    inherited_marker = (
        "" if is_main or (tag in HEADINGS and in_article_header) else parent.aside
    )
    path = parent.path
    marker = inherited_marker or _get_boilerplate_marker(tag, attributes)
    if tag in _BLOCKS and not inherited_marker and marker not in _NON_WRAPPER_MARKERS:
        path = _extend_path(path, tag, attributes.get("class"), apart=bool(marker))
        marker = ""
        path.article = path if is_main or tag == "article" else path.article
        for wrapper in path.outwards() if is_main else ():
            wrapper.apart = False
    stack.append(_Element(tag, path, marker, parent.in_link or "href" in attributes))


def _extend_path(
    parent: TagPath, tag: str, classes: str | None, apart: bool
) -> TagPath:
    """Get or create an element's child path and increment its element count. Articles never share a path."""
    anonymous = tag in _LAYOUT_TAGS and not classes
    segment = (
        tag,
        len(parent.children) if anonymous or tag == "article" else classes,
        apart,
    )
    if segment not in parent.children:
        parent.children[segment] = TagPath(
            tag, parent, parent.article, anonymous, apart
        )
    parent.children[segment].n_elements += 1
    return parent.children[segment]


def _get_boilerplate_marker(tag: str, attributes: dict[str, str]) -> str:
    if tag in _BOILERPLATE_TAGS:
        return tag
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _INVISIBLE.search(attributes.get("style", "")):
        return "hidden"
    names = (
        ""
        if tag in HEADINGS
        else " ".join([attributes.get(key, "") for key in ("class", "id", "role")])
    )
    for name in names.split():
        words = [word.lower() for word in _NAME_PART.findall(name)]
        for word in words:
            if word in _MODIFIER_WORDS:
                break
            if word in _BOILERPLATE_WORDS:
                return (
                    _ARTICLE_HEADER
                    if word == "header" and words[0] in _ARTICLE_WORDS
                    else word
                )
    return ""
