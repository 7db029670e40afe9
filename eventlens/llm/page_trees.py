"""Web pages as small trees of text blocks, and simple tree matching between them.

A node is a list: key, pages, text hash, characters, characters in links, and
child nodes. The children of one parent have different keys: of siblings with
the same tag and class, the first and last have a node each and all others
share one. So a page with thousands of paragraphs has a tree of a few nodes.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from zlib import crc32

KEY, PAGES, HASH, CHARS, LINKED, CHILDREN = range(6)
# Hash of a node whose text differs between pages.
VARIES = -1

_DEPTH = 100

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
                        |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
                        |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""(?i)(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""")

_BLOCKS = frozenset("""address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody
    tfoot thead tr ul""".split())
# Elements whose content is no markup.
_RAW = {x: re.compile(f"(?i)</{x}(?![a-z])") for x in ("script", "style", "textarea", "title", "iframe", "noscript", "xmp")}
# Elements that never belong to the text of an article.
_ASIDE = frozenset("aside button canvas datalist dialog footer form menu nav object select svg template".split())
_SPECIAL = _ASIDE | {"article", "header", "main"}
# The same, told by the names that pages give to elements.
_ASIDE_NAMES = re.compile(r"""(?<![a-z])(?<!with-)(?<!has-)(?<!no-)(?:ads?|adverts?|advertisements?|banners?|breadcrumbs?
    |comments?|complementary|consent|contentinfo|cookies?|disclaimer|disqus|footer|login|menus?|modal|nav|navbar|navigation
    |newsletter|notices?|pagination|popup|promos?|promotion|related|replies|search|share|sharing|sidebar|social|sponsor
    |sponsored|subscribe|toolbar|widgets?)(?![a-z])""", re.X)
_TOP_NAMES = re.compile(r"(?<![a-z])(?:header|masthead|topbar)(?![a-z])")
# An open element that ends where one of these begins.
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "option": {"option"}}


class Element:
    """An open or closed element of a page: its children, or the text of a block between two tags."""

    __slots__ = ("tag", "key", "aside", "article", "children", "text", "linked", "node")

    def __init__(self, tag: str, key: str, aside: bool = False, article: int = 0):
        self.tag, self.key, self.aside, self.article = tag, key, aside, article
        self.children, self.text, self.linked, self.node = [], "", 0, None


def _opened(tag: str, attributes: str, parent: Element, first: bool) -> Element:
    """A new element; ``first`` tells that the page had no article yet."""
    if not attributes and tag not in _SPECIAL:
        return Element(tag, tag, parent.aside, parent.article)
    names = " ".join(x.strip("\"'") for _, x in _NAMES.findall(attributes)).lower()
    article = 2 if tag == "article" else 1 if tag == "main" or "main" in names.split() else 0
    if article and first:
        # An element before it may lack its end tag.
        return Element(tag, tag, False, max(article, parent.article))
    aside = (parent.aside or tag in _ASIDE or article == 2 and parent.article == 2
             or article < 2 and bool(_ASIDE_NAMES.search(names))
             or not parent.article and (tag == "header" or bool(_TOP_NAMES.search(names))))
    return Element(tag, f"{tag}.{re.sub('[0-9]+', '0', names)}" if names else tag, aside, max(article, parent.article))


def parse(page: str) -> tuple[Element, list[Element]]:
    """The root of a page, and its text blocks in page order, without those that are no article text by their tags or names.

    Tags may be missing, unclosed or cut short. Elements nested deeper than a
    hundred levels count as parts of the hundredth.
    """
    root = Element("", "")
    stack, blocks, text, links, linked, at, articles = [root], [], [], 0, 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if not text:
            return
        joined = " ".join("".join(text).split())
        if joined and not stack[-1].aside:
            block = Element("#", "#", article=stack[-1].article)
            block.text, block.linked = joined, min(linked, len(joined))
            stack[-1].children.append(block)
            blocks.append(block)
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not stack[-1].aside:
            piece = html.unescape(piece)
            text.append(piece)
            linked += len(piece.strip()) if links else 0

    while (start := page.find("<", at)) >= 0:
        found = _TOKEN.match(page, start)
        if not found:
            # A bare sign is text.
            add(page[at:start + 1])
            at = start + 1
            continue
        add(page[at:start])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _RAW:
            if not closing:
                end = _RAW[tag].search(page, at)
                at = end.start() if end else len(page)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in ("br", "td", "th"):
            text.append(" ")
        elif tag in _BLOCKS or tag in _ASIDE:
            end_block()
            links = 0
            if closing:
                if stack[-1].tag == tag:
                    stack.pop()
                elif place := next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0):
                    del stack[place:]
                continue
            while tag in _ENDED_BY.get(stack[-1].tag, ()):
                stack.pop()
            if tag != "hr" and not attributes.endswith("/"):
                element = _opened(tag, attributes, stack[-1], not articles)
                articles += element.article > stack[-1].article
                if len(stack) < _DEPTH:
                    stack[-1].children.append(element)
                else:
                    element.children = stack[-1].children
                stack.append(element)
    add(page[at:])
    end_block()
    return root, blocks


def tree(elements: list[Element], key: str = "") -> list:
    """One node for all these elements of a page. Each text block keeps its node in ``node``."""
    text = "\n".join(x.text for x in elements)
    node = [key, 1, crc32(text.encode("utf-8", "replace")), sum(len(x.text) for x in elements),
            sum(x.linked for x in elements), []]
    groups: dict[str, list[Element]] = {}
    for element in elements:
        element.node = node
        counts: dict[str, int] = {}
        for child in element.children:
            counts[child.key] = counts.get(child.key, 0) + 1
        seen = dict.fromkeys(counts, 0)
        for child in element.children:
            seen[child.key] += 1
            place = "<" if seen[child.key] == 1 else ">" if seen[child.key] == counts[child.key] else "="
            groups.setdefault(place + child.key, []).append(child)
    node[CHILDREN] = [tree(same, name) for name, same in groups.items()]
    return node


def match(left: list, right: list) -> tuple[int, list[tuple]]:
    """Simple tree matching: the most nodes that can be paired in order, below paired parents.

    Returns their number, and for each pair of children their places and their
    own pairs. As keys differ between siblings, the best pairing is the
    heaviest rising sequence of places.
    """
    places = {x[KEY]: i for i, x in enumerate(left[CHILDREN])}
    # The best sequences by their last place; later ones weigh more.
    ends: list[tuple] = [(-1, 0, None, None)]
    for j, child in enumerate(right[CHILDREN]):
        i = places.get(child[KEY])
        if i is None:
            continue
        below = match(left[CHILDREN][i], child)
        at = bisect_left(ends, i, key=lambda x: x[0])
        best = (i, ends[at - 1][1] + below[0], ends[at - 1], (i, j, below[1]))
        after = at
        while after < len(ends) and ends[after][1] <= best[1]:
            after += 1
        ends[at:after] = [best]
    weight, pairs, last = ends[-1][1], [], ends[-1]
    while last[2]:
        pairs.append(last[3])
        last = last[2]
    return weight + 1, pairs[::-1]


def merge(left: list, right: list, pairs: list[tuple] | None = None) -> list:
    """One tree for the pages of both: paired nodes become one, the others keep their place between them."""
    pairs = match(left, right)[1] if pairs is None else pairs
    node = [left[KEY], left[PAGES] + right[PAGES], left[HASH] if left[HASH] == right[HASH] else VARIES,
            left[CHARS] + right[CHARS], left[LINKED] + right[LINKED], []]
    children, i, j = node[CHILDREN], 0, 0
    for a, b, below in [*pairs, (len(left[CHILDREN]), len(right[CHILDREN]), None)]:
        children += left[CHILDREN][i:a]
        children += right[CHILDREN][j:b]
        if below is not None:
            children.append(merge(left[CHILDREN][a], right[CHILDREN][b], below))
        i, j = a + 1, b + 1
    # Nodes that crossed each other are paired by their key alone.
    known: dict[str, list] = {}
    for child in children:
        known[child[KEY]] = merge(known[child[KEY]], child) if child[KEY] in known else child
    node[CHILDREN] = list(known.values())
    return node
