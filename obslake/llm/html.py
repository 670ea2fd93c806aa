"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root.  Pages are made from
templates, so the pieces of one path are alike: an article's paragraphs share
theirs, and so do the entries of a menu.  Text length and punctuation are summed
per path, smoothed over the paths of one container, fused into one score, and
paths under a threshold go.  Parts that their markup names as something else
than the article, such as menus, adverts or comments, are left out beforehand,
unless they hold so much of the text that they must be wrapped around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment, declaration, or tag; quoted attribute values may hold ">".  An unfinished tag runs to the end.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)""",
    re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))|([^\s=/"']+)""")
_MARKS = re.compile(r"[.,;:!?…。，、；：！？]")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr math mi mn mo ms mtext mspace mrow mfrac msqrt mroot msub msup msubsup munder "
    "mover munderover mstyle mpadded mfenced mtable mtr mtd semantics".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style template noscript iframe textarea title svg object select annotation annotation-xml".split())
_OTHER_PARTS = frozenset("nav footer aside button dialog menu".split())
_MAY_WRAP = frozenset(["form", "fieldset", "head"])
_ARTICLE = frozenset(["article", "main"])
_WITHIN = frozenset("ul ol li dl dt dd table thead tbody tfoot tr td th blockquote section figure figcaption pre details".split())
# Elements that a start tag of the same set closes, up to the container that may hold them anew.
_SIBLINGS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
             "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
_SIBLINGS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in _SIBLINGS.items()}

# Words in class, id or role that name a part outside the article.
_OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo cookie cookies consent gdpr notice "
    "notices popup modal overlay social related recommended newsletter subscribe subscription comment "
    "comments respond disqus widget copyright".split())
# Words that name a control of the page, or the subject of a section: their own score decides, at half its value.
_CONTROL_NAMES = frozenset("share sharing toolbar login signup search pagination pager skip".split())
_ABOVE_ARTICLE = frozenset(["header", "masthead", "topbar"])


def _other_part(tag: str, attributes: str, in_article: bool) -> float:
    """How sure an element is no part of the article: 0 if nothing says so, 1 if it is certain.

    Between these, it is left out unless it holds more than this share of the text.
    A listed name on its own says more than one inside a longer name."""
    if tag in _OTHER_PARTS or (tag == "header" and not in_article):
        return 1
    sure = 0.5 if tag in _MAY_WRAP else 0
    if not attributes or tag in ("html", "body"):
        return sure
    names: list[str] = []
    inside: list[str] = []
    for key, *values, alone in _ATTRIBUTE.findall(attributes):
        key, value = (key or alone).lower(), "".join(values).lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return 1
        if key == "style" and re.search(r"display\s*:\s*none", value):
            return 1
        if key in ("class", "id", "role"):
            names += value.split()
            if tag not in _ARTICLE:
                inside += re.split(r"[^a-z]+", value)
    for found, share in ((names, 0.9), (inside, 0.5)):
        if any(n in _OTHER_NAMES or (n in _ABOVE_ARTICLE and not in_article) for n in found):
            return share
    return sure


def _is_control(attributes: str) -> bool:
    """Whether class, id or role is a word that often names a control of the page."""
    return any(
        (key or alone).lower() in ("class", "id", "role") and not _CONTROL_NAMES.isdisjoint("".join(values).lower().split())
        for key, *values, alone in _ATTRIBUTE.findall(attributes))


class _Page:
    """Text blocks of a page in order, each with its tag path.

    Paths are numbered; ``group`` names the container whose paths are smoothed
    together, ``parent`` the path around each, ``control`` those in a likely control of
    the page, and ``in_article`` tells which paths lie in an article element.
    ``parts`` lists elements that may be no part of the article: the one around
    each, and the share of the text that makes it a wrapper."""

    def __init__(self, html: str):
        self.paths: dict[tuple[int, str], int] = {}
        self.group = [0]
        self.parent = [0]
        self.control = [False]
        self.in_article = [False]
        self.parts = [(0, 0.0)]
        self.blocks: list[tuple[int, str, int, int]] = []  # path, text, length in links, part
        self.open: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]  # tag, path, left out, part
        self.text: list[str] = []
        self.linked, self.in_link = 0, False
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        while found := _MARKUP.search(html, at):
            self._add(html[at:found.start()])
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag in _RAW and not found[1]:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag == "br":
                self._add(" ")
            elif tag == "a":
                self.in_link = not found[1]
            elif tag in _INLINE and not (found[3] and _other_part(tag, found[3], True)):
                continue
            elif found[1]:
                self._close(tag)
            elif tag in _VOID:
                self._end_block()
            else:
                self._start(tag, found[3])
        self._add(html[at:])
        self._end_block()

    def _add(self, text: str) -> None:
        if text and not self.open[-1][2]:
            self.text.append(text)
            self.linked += len(text) * self.in_link

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        if text:
            self.blocks.append((self.open[-1][1], text, min(self.linked, len(text)), self.open[-1][3]))
        self.text, self.linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        self.in_link = False
        if tag not in _INLINE and self.open[-1][0] == "p":
            self.open.pop()
        if tag in _SIBLINGS:
            same, holders = _SIBLINGS[tag]
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in holders:
                    break
                if self.open[i][0] in same:
                    del self.open[i:]
                    break
        _, parent, left_out, part = self.open[-1]
        in_article = self.in_article[parent]
        path = self.paths.setdefault((parent, tag + attributes), len(self.group))
        if path == len(self.group):
            shared = in_article or tag in _WITHIN or tag not in ("div", "body", *_ARTICLE)
            named = _is_control(attributes)
            self.group.append(self.group[parent] if shared and not named else path)
            self.parent.append(parent)
            self.control.append(named or self.control[parent])
            self.in_article.append(in_article or tag in _ARTICLE)
        sure = _other_part(tag, attributes, in_article)
        if 0 < sure < 1:
            self.parts.append((part, sure))
            part = len(self.parts) - 1
        self.open.append((tag, path, left_out or sure == 1, part))

    def _close(self, tag: str) -> None:
        self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def article_blocks(self) -> list[tuple[int, str, int]]:
        """Path, text and length in links of the blocks that lie in no other part.

        Shares are of the text outside links, and of that in article elements if there is any."""
        held, in_articles = [0] * len(self.parts), [0] * len(self.parts)
        for path, text, linked, part in self.blocks:
            held[part] += len(text) - linked
            in_articles[part] += (len(text) - linked) * self.in_article[path]
        for i in range(len(self.parts) - 1, 0, -1):
            held[self.parts[i][0]] += held[i]
            in_articles[self.parts[i][0]] += in_articles[i]
        found = []
        for most in (1.0, 0.5):  # where no text would be left, holding most of it is enough
            stays = [True]
            for i, (around, share) in enumerate(self.parts[1:], 1):
                share = min(share, most)
                stays.append(stays[around] and held[i] > share * held[0]
                             and (not in_articles[0] or in_articles[i] > share * in_articles[0]))
            found = [(path, text, linked) for path, text, linked, part in self.blocks if stays[part]]
            if any(linked < len(text) for _, text, linked in found):
                break
        return found


def main_text(html: str | None, threshold: float = 0.3) -> str:
    """The article's text, a line per block; empty if there is none.

    Character references are decoded and white space inside a block becomes
    one space.  A path stays if its score, or that of its container, reaches
    ``threshold`` times the page's best; outside article elements, a path of
    links alone goes where the page has other text.  A short block between two that
    stay, in the same element, stays with them.  Null html counts as empty."""
    page = _Page(html or "")
    blocks = page.article_blocks()
    length, marks, linked, count = (defaultdict(int) for _ in range(4))
    for path, text, in_links in blocks:
        length[path] += len(text)
        marks[path] += len(_MARKS.findall(text))
        linked[path] += in_links
        count[path] += 1
    own = {p: ((length[p] - linked[p]) / n * (marks[p] / n + 0.5)) ** 0.5 * (0.5 if page.control[p] else 1)
           for p, n in count.items()}
    weighed, weight = defaultdict(float), defaultdict(int)
    for p, score in own.items():
        size = length[p] - linked[p] * page.in_article[p]  # an article's lists of links don't lower its score
        weighed[page.group[p]] += score * size
        weight[page.group[p]] += size
    smooth = {p: max(score, weighed[page.group[p]] / max(weight[page.group[p]], 1)) for p, score in own.items()}
    least = threshold * max(smooth.values(), default=0)
    plain = any(linked[p] < 0.9 * length[p] for p in own)
    links = {p for p in own if not page.in_article[p] and count[p] > 2 and linked[p] >= 0.9 * length[p]}
    stay = {p for p in own if smooth[p] >= least and not (plain and p in links)}
    ends: dict[int, list[int]] = {}  # the first and last block that stays in each element's path
    for i, (path, _, _) in enumerate(blocks):
        if path in stay:
            ends.setdefault(page.parent[path], [i, i])[1] = i

    def enclosed(i: int, path: int) -> bool:
        first, last = ends.get(page.parent[path], (i, i))
        return first < i < last and not page.control[path] and linked[path] < 0.9 * length[path]

    return "\n".join(text for i, (path, text, _) in enumerate(blocks) if path in stay or enclosed(i, path))


def main_texts(html: Column, threshold: float = 0.3) -> Column:
    """Column of main texts of an html column, see ``main_text``."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), threshold) for p in pages], pa.string())

    return extract(html)
