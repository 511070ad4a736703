"""Tokenize a web page into tags and text runs, each with a feature that can be weighted.

The parser tolerates malformed HTML, as a browser does, and runs in linear time. An element marked
up as a menu, advert, form or similar, or containing only links, is *boilerplate* (flagged as
``furniture``): only its outer tags become tokens.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset("p br pre blockquote".split())
LIST_TAGS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption hr".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center header details summary address".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select label svg template".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset("script style title textarea noscript iframe".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | PARAGRAPH_TAGS
    | LIST_TAGS
    | CONTAINER_TAGS
    | {"nav", "aside", "footer", "form", "dialog"}
)

# Keywords in a class, id or role that indicate boilerplate, a header or the main content.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog foot footer gdpr menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe widget""".split()
)
HEADER_WORDS = frozenset("header masthead topbar".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())

_ROOT_TAGS = ("html", "body")
# Up to this many words of bare text before a container's first block are a byline, as in a reply.
_BYLINE_WORDS = 8
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.S,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.I) for name in HIDDEN_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
# Code points beyond the Unicode range all decode the same, and Python rejects very long integers.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


class Token(NamedTuple):
    """A tag or a text run. ``size`` is the word count, or 1 for a tag.

    The token's feature is ``(kind, in_core)``. The page's *core* is the container with the most
    prose, plus the siblings that continue its text. Block-level tags have a newline as their
    ``text``. ``declared`` is true if the token is inside the page's ``article`` or ``main``
    element, regardless of where the core is.
    """

    kind: str
    in_core: bool
    size: int
    text: str
    declared: bool


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    hint: str = ""
    classes: str = ""
    block: _Element | None = None
    box: _Element | None = None
    linked: bool = False
    words: int = 0
    link_words: int = 0
    links: int = 0
    prose: float = 0
    has_title: bool = False
    has_heading: bool = False
    texts: int = 0
    furniture: bool = False
    running_words: int = 0
    signed: bool = False
    has_replies: bool = False


@functools.lru_cache(maxsize=4096)
def _classify_element(name: str, attributes: str) -> tuple[str, str]:
    """Return the role hint inferred from an element's tag and attributes, and its CSS classes."""
    attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    keywords = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", identifiers)}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if name in HEADING_TAGS or name in _ROOT_TAGS:
        keywords = set()
    if name in BOILERPLATE_TAGS or is_hidden or keywords & BOILERPLATE_WORDS:
        hint = "furniture"
    elif name == "header" or keywords & HEADER_WORDS:
        hint = "header"
    else:
        hint = (
            "content" if name in ("article", "main") or keywords & CONTENT_WORDS else ""
        )
    return hint, attrs.get("class", "")


def _pieces(html: str) -> Iterator[str | tuple[str, str, str]]:
    """Yield visible text as strings and tags as ``(slash, name, attributes)`` tuples."""
    pos = 0
    while tag := _MARKUP.search(html, pos):
        if tag.start() > pos:
            yield html[pos : tag.start()]
        pos, name = tag.end(), (tag[2] or "").lower()
        if name in HIDDEN_TAGS and not tag[1] and not tag[3].endswith("/"):
            pos = _END_TAG_PATTERNS[name].search(html, pos).end()
        elif name:
            yield tag[1], name, tag[3]
    yield html[pos:]


def _parse_html(
    html: str,
) -> tuple[list[_Element], list[tuple[_Element, str | None, int]]]:
    """Return the elements, parents first, and an ``(element, text, size)`` event per tag or text."""
    current = root = _Element("html", None)
    root.block = root.box = root
    elements, events, open_elements = [root], [], defaultdict(list)

    def close_element(name: str) -> None:
        nonlocal current
        closed_name = None
        while closed_name != name:
            events.append((current, None, 1))
            closed_name, current = current.name, current.parent
            open_elements[closed_name].pop()

    for fragment in _pieces(html):
        if isinstance(fragment, str):
            text = (
                unescape(_LONG_CHAR_REF.sub(r"&#0\1", fragment))
                if "&" in fragment
                else fragment
            )
            word_count = len(text.split())
            current.words += word_count
            current.link_words += word_count * (
                current.linked or not any(map(str.isalnum, text))
            )
            events.append((current, text.replace("\n", " "), word_count))
            continue
        slash, name, attributes = fragment
        if slash:
            # An unmatched inline end tag must not close its enclosing container.
            if open_elements[name] and (
                name in BLOCK_TAGS or open_elements[name][-1].box is current.box
            ):
                close_element(name)
            continue
        while name in _IMPLICITLY_CLOSED_BY.get(current.block.name, ()):
            close_element(current.block.name)
        element = _Element(name, current, *_classify_element(name, attributes))
        element.block = element if name in BLOCK_TAGS else current.block
        element.box = (
            element if name in CONTAINER_TAGS or name in ("td", "form") else current.box
        )
        element.linked = current.linked or name == "a"
        elements.append(element)
        events.append((element, None, 1))
        if name not in VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            current = element
            open_elements[name].append(element)
    return elements, events


def _mark_boilerplate(elements: list[_Element]) -> None:
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.link_words += element.link_words
        element.parent.links += element.links + (element.name == "a")
        element.parent.has_title |= element.has_title or element.name in ("h1", "main")
    non_link_words = elements[0].words - elements[0].link_words
    for element in elements[1:]:
        # Themes put classes such as "has-sidebar" or "tag-social" on the article's wrappers.
        has_most_text = 2 * (element.words - element.link_words) > non_link_words
        is_page_wrapper = element.has_title and (
            has_most_text or element.name in ("article", "main")
        )
        container = element.parent.box
        in_content = (
            container.hint == "content"
            or element.has_title
            and container.name not in _ROOT_TAGS
        )
        is_page_header = element.hint == "header" and not in_content
        has_only_links = element.links >= 3 and element.link_words == element.words
        is_menu = has_only_links and element.name in ("ul", "div")
        is_boilerplate = is_page_header or is_menu or element.hint == "furniture"
        element.furniture = (
            element.parent.furniture or is_boilerplate and not is_page_wrapper
        )


def _score_core_candidate(box: _Element) -> float:
    markup_weight = 12 if box.name == "article" else 4 if box.hint == "content" else 1
    return (
        box.prose
        * markup_weight
        * (6 if box.has_title else 2 if box.has_heading else 1)
    )


def _layout_signature(box: _Element) -> tuple:
    return box.parent, box.name, box.classes or box.texts == 1


def _find_core(
    elements: list[_Element], events: list[tuple]
) -> tuple[_Element, _Element]:
    """Find the container with the most direct prose and expand it to the enclosing article."""
    for element, text, word_count in events:
        if text and not element.furniture and not element.linked:
            element.box.prose += (
                word_count if element.block is not element.box else word_count / 2
            )
            element.box.has_heading |= element.block.name in HEADING_TAGS
            element.block.texts = 1
    for element in reversed(elements[1:]):
        element.parent.texts += element.texts
        # Next to a heading, treat a container with a single text block as a paragraph.
        if element.texts == 1 and element.parent.box.has_heading:
            element.parent.box.prose += element.prose
    core = max(elements, key=_score_core_candidate)
    _count_prose_words(elements, events)
    has_title = core.has_title or _expand_to_siblings(core, elements)[0].has_title
    if core.parent and core.name not in ("article", "main") and not has_title:
        # Sibling containers with the same layout signature belong to the same text.
        similar_count = sum(
            other.prose > 0 and _layout_signature(other) == _layout_signature(core)
            for other in elements
        )
        if similar_count > 1 and (
            core.classes or core.name == "section" or core.texts == 1
        ):
            core = core.parent
    article = core
    ancestor_tags = ("article",) if has_title else ("article", "main")
    while article and article.name not in ancestor_tags:
        article = article.parent
    return _expand_to_siblings(article or core, elements)


def _count_prose_words(elements: list[_Element], events: list[tuple]) -> None:
    """Count each element's words, excluding boilerplate, links, headings and replies."""
    bare_word_counts = defaultdict(int)
    seen_containers = set()
    for element, text, word_count in events:
        if text is None or not word_count or element.furniture:
            continue
        box = element.box
        if element.block is box:
            bare_word_counts[box] += word_count
        elif box not in seen_containers:
            seen_containers.add(box)
            box.signed = (
                box.name == "div"
                and not box.hint
                and 0 < bare_word_counts[box] <= _BYLINE_WORDS
            )
        if not element.linked and element.block.name not in HEADING_TAGS:
            element.running_words += word_count
    for element in reversed(elements[1:]):
        is_reply = element.signed and not element.has_heading
        element.running_words *= not is_reply
        element.parent.running_words += element.running_words
        element.parent.has_replies |= is_reply or element.has_replies


def _is_continuation(sibling: _Element, element: _Element) -> bool:
    """Return whether ``sibling`` continues or introduces the text of ``element``."""
    has_content_hint = sibling.name != "article" and "content" in (
        sibling.hint,
        sibling.parent.hint,
    )
    is_content = has_content_hint or sibling.name == "section"
    same_layout = bool(element.classes or element.texts == 1) and _layout_signature(
        sibling
    ) == _layout_signature(element)
    adds_title = (
        sibling.has_title
        and not element.has_title
        and sibling.parent.name not in _ROOT_TAGS
    )
    return (
        is_content
        or same_layout
        or adds_title
        or 2 * sibling.running_words >= element.running_words > 0
    )


def _expand_to_siblings(
    core: _Element, elements: list[_Element]
) -> tuple[_Element, _Element]:
    """Return the first and last sibling elements spanned by the core's text."""
    children = defaultdict(list)
    for element in elements[1:]:
        children[element.parent].append(element)
    first = last = current = main = core
    while main and main.name != "main":
        main = main.parent
    while current.parent and current.name not in ("article", "main"):
        candidates = [
            sibling
            for sibling in children[current.parent]
            if sibling is current or sibling.running_words
        ]
        selected = [
            sibling
            for sibling in candidates
            if sibling is current or main or _is_continuation(sibling, current)
        ]
        if len(selected) > 1:
            first, last = selected[0], selected[-1]
        if (selected[0], selected[-1]) != (candidates[0], candidates[-1]):
            break
        current = current.parent
        # There may also be bare text between the containers.
        if main and current.running_words > sum(
            sibling.running_words for sibling in candidates
        ):
            first = last = current
    return first, last


def _find_declared_content(elements: list[_Element]) -> _Element | None:
    """Return the page's only ``article``, or else its only ``main``, unless it contains replies."""
    for name in ("article", "main"):
        matches = [
            element
            for element in elements
            if element.name == name and element.running_words
        ]
        if len(matches) == 1 and not matches[0].has_replies:
            return matches[0]
    return None


def _get_event_range(first: _Element, last: _Element, events: list[tuple]) -> range:
    """Return the event indices between the start tag of ``first`` and the end tag of ``last``."""
    first_indices, last_indices = (
        [
            index
            for index, (element, text, _) in enumerate(events)
            if element is boundary and text is None
        ]
        for boundary in (first, last)
    )
    return range(
        first_indices[0] + 1 if first_indices else 0,
        last_indices[1] if last_indices[1:] else len(events),
    )


def _get_tag_category(name: str) -> str:
    if name in PARAGRAPH_TAGS:
        return "paragraph"
    if name in HEADING_TAGS:
        return "title" if name == "h1" else "heading"
    return "list" if name in LIST_TAGS else "box" if name in BLOCK_TAGS else "inline"


def tokenize_page(html: str) -> list[Token]:
    """Return all tokens of a page in document order."""
    elements, events = _parse_html(html)
    _mark_boilerplate(elements)
    core = _find_core(elements, events)
    core_range = _get_event_range(*core, events)
    article = _find_declared_content(elements)
    declared_range = _get_event_range(article, article, events) if article else ()
    tokens = []
    for index, (element, text, size) in enumerate(events):
        if element.furniture and (text is not None or element.parent.furniture):
            continue
        if text is not None:
            kind = (
                "link_words"
                if element.linked
                else f"{_get_tag_category(element.block.name)}_words"
            )
        else:
            text = "\n" * (element.name in BLOCK_TAGS)
            kind = "furniture" if element.furniture else _get_tag_category(element.name)
            is_article_boundary = element in (*core, article) and element.name in (
                "article",
                "main",
            )
            kind = "article_tag" if is_article_boundary else f"{kind}_tag"
        tokens.append(
            Token(kind, index in core_range, size, text, index in declared_range)
        )
    return tokens
