"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered where
many of them are link text.  The element whose children have the largest sum
of densities is the heart of the article.  The article is the <article> or
<main> element around it or, on a page without these, all text but the blocks
beside the heart that consist mostly of links.  Elements that name themselves
as menus, adverts, comments and the like never count.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.rows import with_results
from quarry.sources.tables import table_path

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<(?:[!?]|/?[a-zA-Z])[^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
NOT_LETTERS = re.compile(r"[\W\d_]+")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without an end tag, elements whose content is not markup, and elements that do not break lines of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style iframe textarea title xmp noembed noframes".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
# Elements that stand in a line of text and whose content is not part of it.
EMBEDDED = set("svg math object template noscript".split())
# Drawings and formulas have elements of their own, some of which hold page markup again; other page markup ends them.
FOREIGN = {"svg", "math"}
WITHIN_LINE = INLINE | EMBEDDED
PAGE_MARKUP_IN_FOREIGN = set("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
ENDS_FOREIGN = set(
    "article aside b big blockquote body br center code dd div dl dt em embed figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr i img li main menu meta nav ol p pre ruby s section small span strike strong sub sup table tt u ul var".split())
# A start tag ends open elements of these kinds, up to the nearest of the given containers.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
# Elements and names that stand for anything but the article; names are compared whole, without case, hyphens and digits.
NOT_ARTICLE = set("nav aside footer form button select dialog menu".split())
NOT_ARTICLE_NAMES = set(
    "ad adbanner adcontainer ads adslot adv advert adverts advertisement advertising adwrapper banner breadcrumb "
    "breadcrumbs comment commentbody commentlist comments commentsarea commentsection complementary consent contentinfo "
    "cookie cookiebanner cookieconsent cookienotice cookies disqus disqusthread footer gdpr leftsidebar mainmenu mainnav "
    "mainnavigation masthead menu modal nav navbar navigation navmenu newsletter newslettersignup notice notices outbrain "
    "overlay pagefooter pager pagination popup promo promoted promotion recommended related relatedarticles relatedposts "
    "replies reply respond rightsidebar search searchform share sharebuttons sharing sidebar signup sitefooter sitenav "
    "sitenavigation social sociallinks socialshare sponsor sponsored subscribe subscription taboola toolbar widget".split())
# A name of several words stands for the same if the others only say where or what kind of box it is.
BOX_WORDS = set(
    "area bar block blog body bottom box button buttons col column container content dialog entry form global group holder "
    "icons inner item items layer left link links list main message module outer page panel post right row section site "
    "slot strip text top unit user view wrap wrapper zone".split())
COMMENTS = set("comment comments commentsarea commentsection disqus disqusthread".split())
PAGE_HEADER = {"header", "siteheader"}
ARTICLE = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())


class Page:
    """The elements of a page in document order, with their pieces of text.

    Element ``i`` covers the pieces from ``first[i]`` up to ``last[i]``; a
    piece is ``(element, text)``, or ``(element, None)`` where a line ends.
    """

    def __init__(self, source: str):
        self.tags, self.parents, self.skipped, self.foreign = ["html"], [-1], [False], [False]
        self.other = set()  # article elements that name themselves as something else
        self.first, self.last, self.pieces = [0], [0], []
        self.open, self.n_open = [0], Counter(["html"])
        at = 0
        while True:
            mark = MARKUP.search(source, at)
            self._text(source[at:mark.start()] if mark else source[at:])
            if not mark:
                break
            at = mark.end()
            tag = (mark["tag"] or "").lower()
            if mark["end"]:
                self._close(tag)
            elif tag in RAW and not (self._in_foreign() and (tag == "title" or mark["attributes"].endswith("/"))):
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag:
                self._start(tag, mark["attributes"])
        while self.open:
            self._pop()
        self._settle_skipped()

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], html.unescape(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body") and (tag == "html" or self.n_open["body"]):
            return
        while self._in_foreign() and tag in ENDS_FOREIGN:
            self._pop()
        foreign = self._in_foreign() or tag in FOREIGN
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if not foreign and tag not in WITHIN_LINE:
            self._end_open("p", "table td th button")
        if not foreign and tag in ENDS:
            self._end_open(*ENDS[tag])
        node, parent = len(self.tags), self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.foreign.append(foreign)
        self.skipped.append(self._is_skipped(node, attributes))
        self.first.append(len(self.pieces))
        self.last.append(len(self.pieces))
        if self._breaks_line(node):
            self.pieces.append((node, None))
        if not (attributes.endswith("/") if foreign else tag in VOID):
            self.open.append(node)
            self.n_open[tag] += 1

    def _in_foreign(self) -> bool:
        """Whether the next tag belongs to a drawing or formula."""
        return self.foreign[self.open[-1]] and self.tags[self.open[-1]] not in PAGE_MARKUP_IN_FOREIGN

    def _breaks_line(self, node: int) -> bool:
        return not self.foreign[node] and self.tags[node] not in WITHIN_LINE

    def _is_skipped(self, node: int, attributes: str) -> bool:
        """Whether an element is something else than the article by its own tag and attributes."""
        tag = self.tags[node]
        if tag == "body" or self.foreign[node] and tag not in FOREIGN:
            return False
        if tag in EMBEDDED:
            return True
        if not attributes and tag not in PAGE_HEADER:
            return tag in NOT_ARTICLE
        values = {}
        for m in ATTRIBUTE.finditer(attributes):
            values.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
        plain = lambda name: NOT_LETTERS.sub("", name.lower())
        names = {plain(w) for w in f"{values.get('class', '')} {values.get('role', '')}".split()}
        within = any(self.n_open[t] for t in ARTICLE)
        # Ids of headings and sections are mostly link targets made from their titles, which can be about anything.
        own = plain(values.get("id", ""))
        if tag not in HEADINGS and (own in COMMENTS and not within or not (tag == "section" or "section" in names)):
            names.add(own)
        parts = [{p.lower() for p in NAME_PART.findall(w)} for w in f"{values.get('class', '')} {values.get('role', '')}".split()]
        named = bool(names & NOT_ARTICLE_NAMES) or any(
            p & NOT_ARTICLE_NAMES and p <= NOT_ARTICLE_NAMES | BOX_WORDS for p in parts)
        if tag in ARTICLE:
            if named:
                self.other.add(node)
            return False
        if PAGE_HEADER & {tag, *names} and not within:
            return True
        return (tag in NOT_ARTICLE or named or "hidden" in values or values.get("aria-hidden", "").lower() == "true"
                or bool(NO_DISPLAY.search(values.get("style", ""))))

    def _settle_skipped(self) -> None:
        """Extend ``skipped`` to all that skipped elements hold, unless the article is in them."""
        chars = [0] * len(self.tags)
        for node, text in self.pieces:
            if text:
                chars[node] += len("".join(text.split()))
        for i in range(len(chars) - 1, 0, -1):
            if not self.skipped[i]:
                chars[self.parents[i]] += chars[i]
        articles = [i for i, tag in enumerate(self.tags) if tag in ARTICLE and i not in self.other]
        if articles:
            # An article in a skipped element is the page's own if it has more text than all that is not skipped.
            node = longest = max(articles, key=chars.__getitem__)
            around = []
            while (node := self.parents[node]) >= 0:
                around.append(node)
            if chars[longest] > chars[0] and not any(self.tags[i] in EMBEDDED for i in around):
                for i in around:
                    self.skipped[i] = False
        for i in range(1, len(self.tags)):
            self.skipped[i] = self.skipped[i] or self.skipped[self.parents[i]]

    def _end_open(self, kinds: str, containers: str) -> None:
        """Close the innermost open element of ``kinds`` unless one of ``containers`` lies between."""
        if not any(self.n_open[kind] for kind in kinds.split()):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in kinds.split():
                while len(self.open) > depth:
                    self._pop()
                return
            if tag in EMBEDDED or tag in containers.split():
                return

    def _close(self, tag: str) -> None:
        if tag in ("html", "body") or tag in VOID or not self.n_open[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                while len(self.open) > depth + 1:
                    self._pop()
                self._pop(ended=True)
                return

    def _pop(self, ended: bool = False) -> None:
        node = self.open.pop()
        self.n_open[self.tags[node]] -= 1
        if not ended and self.tags[node] in EMBEDDED - FOREIGN:
            self.skipped[node] = False  # without an end tag, what follows it is the page's own text
        if self._breaks_line(node):
            self.pieces.append((node, None))
        self.last[node] = len(self.pieces)

    def densities(self) -> list[float]:
        """Composite text density of every element, from what is not skipped."""
        n = len(self.tags)
        chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
        for node, text in self.pieces:
            if text and not self.skipped[node]:
                chars[node] += len("".join(text.split()))
        for i in range(n - 1, -1, -1):
            if self.skipped[i]:
                continue
            if self.tags[i] == "a":
                link_chars[i], link_tags[i] = chars[i], tags[i] + 1
            if i:
                up = self.parents[i]
                chars[up] += chars[i]
                tags[up] += tags[i] + 1
                link_chars[up] += link_chars[i]
                link_tags[up] += link_tags[i]
        share = link_chars[0] / max(1, chars[0])
        result = []
        for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
            base = math.log(c * lc / max(1, c - lc) + share * c + math.e)
            weight = math.log(max(1.0, c / max(1, lc) * max(1, t) / max(1, lt)) + 1) / max(0.5, math.log(base) + 1)
            result.append(c / max(1, t) * weight if c else 0.0)
        return result

    def article(self) -> tuple[int, list[int]]:
        """The element that holds the whole article, and the way up to it from the heart of the article."""
        density = self.densities()
        total = [0.0] * len(density)
        for i in range(1, len(density)):
            total[self.parents[i]] += density[i]
        path = [max(range(len(total)), key=lambda i: (total[i], density[i]))]
        while self.parents[path[-1]] >= 0:
            path.append(self.parents[path[-1]])
        outer = [i for i, node in enumerate(path) if self.tags[node] in ARTICLE]
        return (path[outer[-1]], [path[outer[-1]]]) if outer else (path[-1], path)

    def text(self) -> str:
        """The lines of the article, each with single spaces, without empty ones."""
        top, (heart, *path) = self.article()
        # Blocks beside the heart are judged whole, and each line of text between them by itself (block -1).
        block, linked, silent = [-1] * len(self.tags), [False] * len(self.tags), [False] * len(self.tags)
        path = set(path)
        for i, tag in enumerate(self.tags):
            up = self.parents[i]
            if i:
                block[i], linked[i], silent[i] = block[up], linked[up] or tag == "a", silent[up]
            if i == heart or block[i] == -1 and i not in path and self._breaks_line(i):
                block[i] = i
            silent[i] |= self.skipped[i] and tag in EMBEDDED
        lines, line, chars, link_chars = [], [], Counter(), Counter()
        for node, text in [*self.pieces[self.first[top]:self.last[top]], (top, None)]:
            if text is None:
                if not silent[node]:
                    if words := "".join(t for _, t in line).split():
                        of = block[line[0][0]] if block[line[0][0]] >= 0 else -1 - len(lines)
                        for i, t in line:
                            size = len("".join(t.split()))
                            chars[of] += size
                            link_chars[of] += size * linked[i]
                        lines.append((of, " ".join(words)))
                    line = []
            elif not self.skipped[node]:
                line.append((node, text))
        return "\n".join(words for of, words in lines if of == heart or of >= 0 and self.tags[of] in HEADINGS
                         or 2 * link_chars[of] <= chars[of])


def extract_main_text(pages: DataFrame, column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The rows of ``pages`` with ``text``, the article on the page, and its length ``n_chars``.

    Paragraphs, headings, list items and table cells are lines of their own, in page
    order; character references are decoded.  Nothing of the article is left out for being
    short or for standing apart from the rest.  Null and empty pages, and pages of menus only, give an empty text.
    """
    def make():
        def extract(source: bytes) -> tuple:
            text = Page(source.decode("utf-8", "surrogatepass")).text()
            return text, len(text)
        return extract
    return with_results(pages, make, "text string, n_chars long", keep=keep, text=column)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(root, "pages")), keep=["page_id", "url"])
