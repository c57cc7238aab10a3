"""Extract the main text of web pages by composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and little link text; menus and teasers are the opposite. Every element gets a
link-adjusted density, and the container with the highest sum of child densities is the main content. The minimum
density on the path from the body to that container is the threshold for including additional content blocks.

Boilerplate, detected by tag, role, class or id, only affects the densities: its text counts as link text and its
descendants are down-weighted. Real articles often have misleading wrapper names, so it can still be selected.
"""

import math
import re
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column

from evenkeel.llm.batches import iter_strings, make_text_udf
from evenkeel.llm.html_tree import INLINE_TAGS, VOID_TAGS, Element, parse_html

# Block tags that form part of an article and are therefore never its container.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS.union(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody thead tr ul".split()
)
# Tags not rendered as text, boilerplate tags, and keywords that indicate boilerplate in a role, class or id.
UNSEEN = frozenset("audio button canvas object select svg template video".split())
FURNITURE = frozenset("aside dialog footer menu nav".split())
FURNITURE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# A name containing one of these words, such as "has-sidebar", describes a state or topic, not the element's role.
STATE_WORDS = frozenset(
    "category closed disabled enabled has is no open tag with without".split()
)
# Suspected boilerplate is credited with this fraction of its text beyond NOTICE_CHARS, capped at NOTICE_CHARS.
NAMED_SHARE = 0.5
NOTICE_CHARS = 500
MIN_PART_SHARE = 0.5
# An element inside the content is low-density below this fraction of the content's maximum child density.
SPARSE_SHARE = 0.2
# Lower bound on a page's link text ratio. Without it, the logarithm's base would be 1 on pages with no links.
MIN_LINK_SHARE = 0.1

_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class ElementStats:
    """Subtree counts, density, sum of child densities and best-scoring container for one element.

    ``stray_links`` counts links outside paragraphs and headings. ``weight`` is the minimum weight of the element and
    its ancestors.
    """

    chars: int
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    stray_links: int = 0
    holds_main: bool = False
    is_furniture: bool = False
    weight: float = 1.0
    density: float = 0.0
    density_sum: float = 0.0
    densest_child: float = 0.0
    best: Element | None = None
    best_sum: float = 0.0

    def add_child(self, density: float) -> None:
        self.density_sum += density
        self.densest_child = max(self.densest_child, density)


def extract_main_text(page: Column) -> Column:
    """Extract the main content of an HTML page of any size and depth as a single line of plain text.

    Character references are decoded, and whitespace within and between blocks is collapsed to one space. Unclosed and
    unmatched tags are tolerated. Null, empty and boilerplate-only pages give an empty string. Ties between containers
    go to the first in document order. Rows are processed independently, and no column names are assumed.
    """
    extract_udf = make_text_udf(
        lambda pages: pa.array(map(extract, iter_strings(pages)), pa.string()), "string"
    )
    return extract_udf(page.cast("string"))


def extract(page: str) -> str:
    elements = parse_html(page)
    element_stats = compute_element_stats(elements)
    blocks = _select_content_elements(elements[0], element_stats)
    for block in blocks:
        _remove_boilerplate(block, element_stats)
    return " ".join(filter(None, (block.text() for block in blocks)))


def composite_density(counts: ElementStats, page_link_ratio: float) -> float:
    """Return weighted characters per tag, scaled by a log factor that favours few link characters and link tags."""
    chars = counts.chars
    link_chars = counts.link_chars
    tags = counts.tags or 1
    if chars == link_chars:
        return 0.0
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    inverse_link_ratio = (
        max(chars, 2) / (link_chars or 1) * tags / (counts.link_tags or 1)
    )
    return counts.weight * chars / tags * math.log(inverse_link_ratio, base)


def compute_element_stats(elements: list[Element]) -> dict[Element, ElementStats]:
    """Compute stats for elements given in document order, aggregating bottom-up by iterating in reverse."""
    element_stats = _compute_subtree_counts(elements)
    body_stats = element_stats[elements[0]]
    link_ratio = max(body_stats.link_chars / (body_stats.chars or 1), MIN_LINK_SHARE)
    for element, stats in reversed(element_stats.items()):
        stats.density = composite_density(stats, link_ratio)
        if _is_layout_container(element):
            # Text directly inside a container counts as an additional child.
            stats.add_child(
                composite_density(
                    ElementStats(element.own_chars, weight=stats.weight), link_ratio
                )
            )
            if stats.density_sum and stats.density_sum >= stats.best_sum:
                stats.best, stats.best_sum = element, stats.density_sum
        if parent_stats := element_stats.get(element.parent):
            parent_stats.add_child(stats.density)
            if stats.best and stats.best_sum >= parent_stats.best_sum:
                parent_stats.best, parent_stats.best_sum = stats.best, stats.best_sum
    return element_stats


def _compute_subtree_counts(elements: list[Element]) -> dict[Element, ElementStats]:
    element_stats = {element: ElementStats(element.own_chars) for element in elements}
    for element, stats in reversed(element_stats.items()):
        stats.holds_main |= element.tag in ("main", "h1")
        stats.weight = weight(element, stats.chars, stats.holds_main)
        stats.is_furniture = stats.weight < 1
        stats.stray_links += (
            element.tag == "a"
            and element.block.tag != "p"
            and element.block.tag not in HEADINGS
        )
        if is_link := element.tag == "a" or stats.is_furniture:
            stats.link_chars = stats.chars
        if parent_stats := element_stats.get(element.parent):
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_tags += stats.link_tags + is_link
            if not stats.is_furniture:
                parent_stats.stray_links += stats.stray_links
                parent_stats.holds_main |= stats.holds_main
    for element in elements[1:]:
        element_stats[element].weight = min(
            element_stats[element].weight, element_stats[element.parent].weight
        )
    return element_stats


def weight(element: Element, chars: int, contains_main: bool) -> float:
    """Return 0 for hidden elements and non-content tags, a reduced weight for suspected boilerplate, and otherwise 1."""
    if element.tag in UNSEEN or element.tag in FURNITURE:
        return 0.0
    words = set()
    if element.markup:
        attrs = element.attributes()
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDING_STYLE.search(attrs.get("style", ""))
        ):
            return 0.0
        # A heading's id is usually a slug of its text, which says nothing about its role.
        names = [
            attrs.get("role", ""),
            attrs.get("class", ""),
            "" if element.tag in HEADINGS else attrs.get("id", ""),
        ]
        for name in " ".join(names).split():
            if STATE_WORDS.isdisjoint(
                name_words := [word.lower() for word in _NAME_WORD.findall(name)]
            ):
                words.update(name_words)
    is_page_header = (
        element.tag == "header" or "header" in words and not contains_main
    ) and not element.in_article
    has_boilerplate_hint = (
        element.tag == "form" or not FURNITURE_WORDS.isdisjoint(words)
    ) and not contains_main
    if not is_page_header and not has_boilerplate_hint:
        return 1.0
    return min(NAMED_SHARE * max(chars - NOTICE_CHARS, 1), NOTICE_CHARS) / (chars or 1)


def _select_content_elements(
    body: Element, element_stats: dict[Element, ElementStats]
) -> list[Element]:
    """Return the best container and any additional content blocks in document order. Zero-density pages have none.

    Additional blocks come from siblings of the best container or of its ancestors. A sibling qualifies if it directly
    continues the content (prose, or the same tag and class), or if it meets the density threshold and holds a
    container with at least ``MIN_PART_SHARE`` of the best container's density sum.
    """
    if not element_stats[body].best_sum:
        return []
    path = [best := element_stats[body].best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(element_stats[element].density for element in path)
    min_density_sum = MIN_PART_SHARE * element_stats[best].density_sum
    before, after = [], []
    for node, parent in pairwise(path):
        wraps_only_best = element_stats[node].chars == element_stats[best].chars
        blocks = []
        for child in parent.elements():
            stats = element_stats[child]
            if child is node:
                before, blocks = blocks + before, []
            elif not stats.density:
                continue
            elif (
                wraps_only_best
                and 2 * stats.link_chars < stats.chars
                and _is_content_continuation(child, node)
            ):
                blocks.append(child)
            elif (
                stats.best
                and stats.density >= threshold
                and stats.best_sum >= min_density_sum
            ):
                blocks.append(stats.best)
        after += blocks
    return [*before, best, *after]


def _is_content_continuation(sibling: Element, content: Element) -> bool:
    """Return whether a sibling is the headline, more prose in the same container, or has the content's tag and class."""
    if sibling.tag in PROSE or sibling.tag == "header":
        return sibling.tag == "h1" or sibling.parent.tag != "body"
    css_class = content.attributes().get("class")
    return (
        sibling.tag == content.tag
        and sibling.attributes().get("class") == css_class
        and (bool(css_class) or sibling.tag == "section")
    )


def _remove_boilerplate(
    block: Element, element_stats: dict[Element, ElementStats]
) -> None:
    """Clear a block's low-density descendants that are boilerplate, or containers of links or of other containers.

    These are typically menus, teasers and user comments. Lists and tables embedded in the prose are kept as content.
    """
    min_density = SPARSE_SHARE * element_stats[block].densest_child
    stack = block.elements()
    while stack:
        stats, children = element_stats[element := stack.pop()], element.elements()
        is_standalone = (
            _is_layout_container(element)
            or element.tag in ("ol", "ul")
            and element.parent.tag == "body"
        )
        is_suspect = (
            is_standalone
            and not stats.holds_main
            and (stats.stray_links or sum(map(_is_layout_container, children)) > 1)
        )
        if stats.density <= min_density and (stats.is_furniture or is_suspect):
            element.children = []
        else:
            stack += children


def _is_layout_container(element: Element) -> bool:
    return (
        element.tag not in PROSE
        and element.tag not in INLINE_TAGS
        and element.tag not in VOID_TAGS
    )
