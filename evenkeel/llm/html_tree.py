"""A lenient single-pass HTML parser that builds an element tree from large, deeply nested or malformed pages."""

import html
import re
from collections import Counter

# HTML element categories: void (no content), raw text (content is not parsed as markup), and inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
# The open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_RE = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits. Truncating to eight still exceeds the Unicode range.
_OVERLONG_CHARREF_RE = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


class Element:
    """An HTML element. ``children`` holds elements and text; ``block`` is the nearest non-inline ancestor or self."""

    __slots__ = (
        "tag",
        "markup",
        "parent",
        "children",
        "own_chars",
        "block",
        "in_article",
    )

    def __init__(self, tag: str, markup: str, parent: "Element | None"):
        self.tag = tag
        self.markup = markup
        self.parent = parent
        self.children = []
        self.own_chars = 0
        self.block = parent.block if tag in INLINE_TAGS else self
        self.in_article = tag == "article" or parent is not None and parent.in_article

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_RE.findall(self.markup)
        }

    def elements(self) -> list["Element"]:
        return [child for child in self.children if not isinstance(child, str)]

    def text(self) -> str:
        """Return all descendant text in document order, with whitespace collapsed and one space between blocks."""
        texts, stack = [], [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                texts.append(node)
            elif node.tag in INLINE_TAGS:
                stack += reversed(node.children)
            else:
                stack += [" ", *reversed(node.children), " "]
        return " ".join("".join(texts).split())


def parse_html(page: str) -> list[Element]:
    """Return the elements in document order, starting with a root body. Scripts, styles and comments are skipped."""
    current = Element("body", "", None)
    elements, open_counts, position = [current], Counter(), 0

    def close_tag(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_counts[closed_tag] -= 1

    while position < len(page):
        match = _MARKUP_RE.search(page, position)
        if text := page[position : match.start() if match else None]:
            text = (
                html.unescape(_OVERLONG_CHARREF_RE.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            current.children.append(text)
            current.own_chars += len(text.strip())
        if match is None:
            break
        position, (is_end_tag, tag, markup) = match.end(), match.groups()
        if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if is_end_tag:
            if open_counts[tag]:
                close_tag(tag)
            elif tag not in INLINE_TAGS and tag not in RAW_TEXT_TAGS:
                current.children.append(" ")
        elif tag in RAW_TEXT_TAGS:
            position = (
                position
                if markup.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
            )
        else:
            if tag == "a" and open_counts["a"]:
                close_tag("a")
            elif tag not in INLINE_TAGS and tag != "br":
                while (
                    current.block.tag == "p"
                    or current.block.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
                ):
                    close_tag(current.block.tag)
            elements.append(element := Element(tag, markup, current))
            current.children.append(element)
            if tag == "a" or tag not in VOID_TAGS and not markup.endswith("/"):
                current = element
                open_counts[tag] += 1
    return elements
