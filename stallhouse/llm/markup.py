"""Tokenize possibly malformed HTML into a flat sequence of tags and text runs, in linear time."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML element categories: void (no content), raw text (no nested markup) and inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)

# The open elements that each start tag implicitly closes. Block elements also close a paragraph.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies dialog footer masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Modifiers that describe an element's state rather than its purpose, as in "has-sidebar".
_STATE_WORDS = frozenset(["has", "no", "with", "without"])

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{20,};?")

TEXT, LINK_TEXT, FURNITURE = "#text", "#link", "#furniture"


class Token(NamedTuple):
    """A tag, a run of text, or an entire boilerplate element."""

    name: str
    offset: int
    text: str
    landmark: (
        tuple[str, int] | None
    )  # name and offset of the enclosing `article` or `main`
    breaks_line: bool


class _Element(NamedTuple):
    name: str
    is_furniture: bool
    landmark: tuple[str, int] | None


def _open_element(
    name: str, raw_attrs: str, offset: int, parent: _Element, strict: bool
) -> _Element:
    if parent.is_furniture or name in ("html", "body"):
        return _Element(name, parent.is_furniture, parent.landmark)
    attributes = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    keywords = set()
    for label in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = re.findall("[a-z]+(?![a-z]|[0-9]+[a-z])", label)
        keywords.update(parts if _STATE_WORDS.isdisjoint(parts) else ())
    role = attributes.get("role", name)
    in_article = parent.landmark is not None and parent.landmark[0] == "article"
    is_page_header = (
        name == "header" or "header" in keywords
    ) and parent.landmark is None
    is_likely_boilerplate = (
        name == "form" or is_page_header or not _BOILERPLATE_WORDS.isdisjoint(keywords)
    )
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        or strict
        and (is_likely_boilerplate or role == "article" and in_article)
    )
    is_landmark = role in ("article", "main") and not in_article and not is_boilerplate
    return _Element(
        name, is_boilerplate, (role, offset) if is_landmark else parent.landmark
    )


def tokenize_html(html: str, strict: bool = True) -> list[Token]:
    """Tokenize a page, skipping comments, scripts and styles and decoding character references.

    Forms, page headers, nested articles and elements matched only by a class, id or role keyword
    count as boilerplate only when `strict` is true.
    """
    tokens = []
    stack = [_Element("", False, None)]
    open_counts = Counter()

    def add_text(start: int, stop: int) -> None:
        if start < stop and not stack[-1].is_furniture:
            text = unescape(_OVERLONG_CHAR_REF.sub("�", html[start:stop]))
            name = LINK_TEXT if open_counts["a"] else TEXT
            tokens.append(Token(name, start, text, stack[-1].landmark, False))

    def close_element(name: str) -> _Element:
        while True:
            element = stack.pop()
            open_counts[element.name] -= 1
            if element.name == name:
                return element

    position = 0
    while match := _MARKUP.search(html, position):
        offset = match.start()
        add_text(position, offset)
        position = match.end()
        is_end_tag, name, raw_attrs = match.groups()
        if name is None:
            continue
        name = name.lower()
        is_block = name not in INLINE_TAGS
        if is_end_tag:
            element = close_element(name) if open_counts[name] else stack[-1]
            if not element.is_furniture:
                tokens.append(Token(name, offset, "", stack[-1].landmark, is_block))
        elif name in _RAW_TEXT_TAGS:
            if not raw_attrs.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[name].search(html, position)
                position = end_match.end() if end_match else len(html)
        else:
            if is_block and open_counts["p"] and name not in _VOID_TAGS:
                close_element("p")
            while stack[-1].name in _IMPLIED_END_TAGS.get(name, ()):
                close_element(stack[-1].name)
            parent = stack[-1]
            element = _open_element(name, raw_attrs, offset, parent, strict)
            if not parent.is_furniture:
                token_name = FURNITURE if element.is_furniture else name
                tokens.append(Token(token_name, offset, "", parent.landmark, is_block))
            if name not in _VOID_TAGS and not (
                raw_attrs == "/" or raw_attrs.endswith(('"/', "'/", " /"))
            ):
                stack.append(element)
                open_counts[name] += 1
    add_text(position, len(html))
    return tokens
