"""Text blocks of HTML pages, and matching of the trees that hold them."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements that part text into blocks; all others run on within one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html "
    "legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content, and those that hold none of a page's text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOISE = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
#: Roles, and words in class names and ids, that mark menus, notices, adverts, comments and the like.
NOISE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
NOISE_WORDS = re.compile(
    r"(?<![a-z0-9])(ads?|adsense|adslot|adverts?|advertisement|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|overlay|pager|pagination|popup|promo|promoted|promotion|related|replies|respond|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|subscription|toolbar|widget)(?![a-z0-9])"
)
#: What a starting element ends if it is still open, and the elements that shield it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SHIELDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "p": {"table", "article", "section", "div", "td", "li", "body"}}
#: Elements nested deeper than this count as part of the one at this depth.
MAX_DEPTH = 40


class Page(HTMLParser):
    """One parsed page: its title, and its text blocks with their places in the page's layout.

    The layout is a tree of [name, children].  Siblings of one name are one node that
    repeats, so a layout does not grow with the length of an article.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.layout: list = ["page", []]
        self._blocks: list[tuple[list, str, bool, bool]] = []
        self._open: list[tuple[str, list, bool, bool]] = [("", self.layout, False, False)]
        self._text: list[str] = []
        self._linked = self._unlinked = 0
        self._in_link = False
        self.feed(html)
        self.close()
        self._end_block()

    def blocks(self) -> list[tuple[int, str]]:
        """(node number in the layout, text) of every block that can be part of the article, in page order.

        If the page marks its main part, and most of the text is in it, all else goes.
        Elsewhere, blocks that consist of links are menus.
        """
        main = sum(len(text) for _, text, inside, _ in self._blocks if inside)
        if 2 * main >= sum(len(text) for _, text, _, linked in self._blocks if not linked) and main:
            kept = [(node, text) for node, text, inside, _ in self._blocks if inside]
        else:
            kept = [(node, text) for node, text, _, linked in self._blocks if not linked]
        numbers = {id(node): i for i, node in enumerate(nodes(self.layout))}
        return [(numbers[id(node)], text) for node, text in kept]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            for ended in ({"p"}, ENDS.get(tag, set())):
                self._end_open(ended, SHIELDS["p"] if ended == {"p"} else SHIELDS.get(tag, set()))
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        _, node, noise, main = self._open[-1]
        if not noise:
            given = {k: (v or "").lower() for k, v in attrs}
            marks = f"{given.get('class', '')} {given.get('id', '')}"
            noise = tag in NOISE or (tag == "header" and not main) or given.get("role") in NOISE_ROLES or "hidden" in given or given.get("aria-hidden") == "true"
            if tag == "article":
                noise = noise or "comment" in marks
            elif tag not in ("html", "body", "main"):
                noise = noise or NOISE_WORDS.search(marks) is not None
            main = main or tag in ("article", "main") or given.get("role") in ("article", "main")
            if tag in BLOCKS and not noise and len(self._open) < MAX_DEPTH:
                name = f"{tag}.{re.sub('[0-9]+', '', given['class'].strip())}" if given.get("class") else tag
                found = next((child for child in node[1] if child[0] == name), None)
                if found is None:
                    found = [name, []]
                    node[1].append(found)
                node = found
        self._in_link = self._in_link or tag == "a"
        self._open.append((tag, node, noise, main))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._end_open({tag}, set() if tag in BLOCKS else BLOCKS)
        if tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        tag, _, noise, _ = self._open[-1]
        if tag == "title" and not self.title:
            self.title = " ".join(data.split())
        if not noise:
            self._text.append(data)
            size = len(data) - data.count(" ")
            self._linked += size * self._in_link
            self._unlinked += size * (not self._in_link)

    def _end_open(self, tags: set[str], shields: set[str]) -> None:
        """Close the innermost open element of `tags` and all within it, unless a shield lies between."""
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                del self._open[i:]
                return
            if self._open[i][0] in shields:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            _, node, _, main = self._open[-1]
            self._blocks.append((node, text, main, not self._unlinked))
        self._text, self._linked, self._unlinked = [], 0, 0


def nodes(tree: list) -> list[list]:
    """All nodes of a tree, each before its children."""
    found, ahead = [], [tree]
    while ahead:
        found.append(ahead.pop())
        ahead.extend(reversed(found[-1][1]))
    return found


def similarity(a: list, b: list) -> int:
    """Simple tree matching: the most nodes that two trees share, in order and at the same depth."""
    if a[0] != b[0]:
        return 0
    return 1 + _scores(a[1], b[1])[-1][-1]


def _scores(a: list[list], b: list[list]) -> list[list[int]]:
    """Best total similarity of the first i trees of `a` with the first j of `b`."""
    best = [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(row[j], best[-1][j + 1], best[-1][j] + similarity(x, y)))
        best.append(row)
    return best


def aligned(a: list[list], b: list[list]) -> list[tuple[int, int]]:
    """The pairs of positions that the best match of two lists of trees brings together."""
    best, pairs, i, j = _scores(a, b), [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def merge(a: list, b: list) -> list:
    """A tree that holds the nodes of both, with matching ones joined."""
    merged, i, j = [], 0, 0
    for x, y in [*aligned(a[1], b[1]), (len(a[1]), len(b[1]))]:
        merged += a[1][i:x] + b[1][j:y]
        if x < len(a[1]):
            merged.append(merge(a[1][x], b[1][y]))
        i, j = x + 1, y + 1
    return [a[0], merged]


def places(wrapper: list, tree: list) -> list[int]:
    """For every node of `tree`, the number of the matching node in `wrapper`, or -1."""
    numbers = {id(node): i for i, node in enumerate(nodes(wrapper))}
    found = {id(tree): numbers[id(wrapper)]}
    ahead = [(wrapper, tree)]
    while ahead:
        a, b = ahead.pop()
        for i, j in aligned(a[1], b[1]):
            found[id(b[1][j])] = numbers[id(a[1][i])]
            ahead.append((a[1][i], b[1][j]))
    return [found.get(id(node), -1) for node in nodes(tree)]
