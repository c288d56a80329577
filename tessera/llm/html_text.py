"""Main text of web pages by composite text density.

Every element of the page gets a density, its characters per tag, lowered by
the share of its text that lies in links. The element whose children have the
largest sum of densities holds the article. Neighbours of it, or of an element
around it up to the body, belong to the article as well if they are at least as
dense as the thinnest element on that path.

What the page itself marks as ``article`` or ``main`` only moves the edges of that
choice: the mark around the winner is taken whole, with other marks that are dense
enough, and thin articles such as teasers are cut out. Marks decide alone only where
a page has no running text whose density could tell anything.

Elements that name themselves as menus, adverts, forms, comments and the like
are left out before anything is measured, unless they hold the page's story.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_arrow, pieces

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
IN_HEAD = frozenset("title meta link style script base noscript template".split())
NEVER_TEXT = frozenset("head title script style noscript template nav footer aside button select textarea dialog iframe "
                       "object svg canvas audio video".split())
NEVER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
# Words in a class or an id that say what an element is for.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|share|social|related|recommended|comments?|disqus|replies|login|search)(?:$|[\s_-])", re.I)
# Of these, the words for text that can be longer than the story it stands beside.
ASIDES = re.compile(r"(?:^|[\s_-])(?:cookies?|consent|gdpr|popup|modal|comments?|disqus|replies)(?:$|[\s_-])", re.I)
STORY_SHARE = 0.2  # an article with this share of the page's text is no teaser
RUNNING_TEXT = 80  # a density sum below this is that of headlines and labels
# An element on the left ends when one on the right begins inside it.
ENDS_BEFORE = {
    "p": frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article aside header footer nav form pre blockquote hr main".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
ENDS = {tag: [above for above, tags in ENDS_BEFORE.items() if tag in tags] for tag in frozenset().union(*ENDS_BEFORE.values())}
SCOPES = frozenset("table ul ol dl article section div body html".split())


class Element:
    __slots__ = ("tag", "parent", "children", "begin", "end", "at", "last", "chars", "link_chars", "tags", "own_chars",
                 "own_tags", "dropped", "named", "aside", "story_chars", "has_headline", "has_story", "in_story")

    def __init__(self, tag: str, parent: Element | None, begin: int, dropped: bool, named: bool = False, aside: bool = False):
        self.tag, self.parent, self.children, self.begin, self.end = tag, parent, [], begin, begin
        self.own_chars = self.own_tags = 0
        self.dropped, self.named, self.aside = dropped, named, aside

    def is_mark(self) -> bool:
        """Whether the page itself marks this element as an article or its main part."""
        return self.tag in ("article", "main")

    def density(self) -> float:
        return (self.chars - self.link_chars) / max(1, self.tags)

    def density_sum(self) -> float:
        return sum(child.density() for child in self.children) or self.density()


class Page(HTMLParser):
    """The elements of a page and its text in order, a space wherever a block or a line ends."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.text: list[str] = []
        self.body = self.open = Element("body", None, 0, False)
        self.elements = [self.body]
        self.opened: Counter[str] = Counter()  # open elements by tag, so that nothing is searched for in vain
        self.feed(html)
        self.close()
        while self.open is not self.body:
            self._end()
        self.body.end = len(self.text)
        self._drop_boilerplate()
        self._measure()

    def handle_starttag(self, tag, attrs):
        if self.opened["head"] and tag not in IN_HEAD:
            self._end_head()
        if tag in ("html", "body"):
            return
        if tag in VOID:
            if tag in ("br", "hr") and not self.open.dropped:
                self.text.append(" ")
            self.open.own_tags += 1
            return
        self._end_before(tag)
        if tag not in INLINE:
            self.text.append(" ")
        dropped = self.open.dropped or tag in NEVER_TEXT or any(
            name == "hidden" or (name == "role" and value in NEVER_ROLES) for name, value in attrs if tag not in ("article", "main"))
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id"))
        named = tag == "form" or ("role", "form") in attrs or self._is_page_header(tag) or bool(names and BOILERPLATE.search(names))
        self.open = Element(tag, self.open, len(self.text), dropped, named, named and bool(ASIDES.search(names)))
        self.opened[tag] += 1
        if not dropped:
            self.elements.append(self.open)

    def _is_page_header(self, tag: str) -> bool:
        """Whether a new element is the header of the page, not of an article."""
        return tag == "header" and not (self.opened["article"] or self.opened["main"])

    def _end_head(self) -> None:
        """End a head whose end tag was left out."""
        while self.opened["head"]:
            self._end()

    def _end_before(self, tag: str) -> None:
        if not any(self.opened[above] for above in ENDS.get(tag, ())):
            return
        above = self.open
        while above.parent:
            if tag in ENDS_BEFORE.get(above.tag, ()):
                while self.open is not above:
                    self._end()
                self._end()
                return
            if above.tag in SCOPES:
                return
            above = above.parent

    def handle_endtag(self, tag):
        if not self.opened[tag]:
            return
        above = self.open
        while above.parent and above.tag != tag:
            above = above.parent
        if above.parent:
            while self.open is not above:
                self._end()
            self._end()

    def _end(self) -> None:
        done, self.open = self.open, self.open.parent
        self.opened[done.tag] -= 1
        done.end = len(self.text)
        if done.tag not in INLINE:
            self.text.append(" ")
        if not done.dropped:
            self.open.own_tags += 1

    def handle_data(self, data):
        if self.open.tag == "head" and data.strip():
            self._end_head()
        if not self.open.dropped:
            self.text.append(data)
            self.open.own_chars += len(data.strip())

    def _drop_boilerplate(self) -> None:
        """Drop what is named as boilerplate, but open what holds the story and drop only the boilerplate inside."""
        if not any(element.named for element in self.elements):
            return
        for element in self.elements:
            element.story_chars, element.has_headline, element.has_story = element.own_chars, element.tag == "h1", element.tag == "main"
        for element in reversed(self.elements[1:]):
            if element.tag != "a" and not element.aside:
                element.parent.story_chars += element.story_chars
            element.parent.has_headline |= element.has_headline
        page_chars = max(1, self.body.story_chars)
        stories = {element for element in self.elements if element.tag == "article" and not element.aside
                   and element.story_chars >= STORY_SHARE * page_chars}
        for element in reversed(self.elements[1:]):
            element.has_story |= element in stories
            element.parent.has_story |= element.has_story
        kept, self.body.in_story = [self.body], not stories
        for element in self.elements[1:]:
            element.in_story = element.parent.in_story or element in stories
            # A long advert beside a marked story is still an advert.
            most = 2 * element.story_chars > page_chars and element.in_story and (element.has_headline or not element.aside)
            element.dropped = element.parent.dropped or (element.named and not element.has_story and not most)
            if not element.dropped:
                kept.append(element)
            elif not element.parent.dropped:
                self.text[element.begin : element.end] = [" "] * (element.end - element.begin)
        self.elements = kept

    def _measure(self) -> None:
        for k, element in enumerate(self.elements):
            element.chars, element.link_chars, element.tags = element.own_chars, 0, element.own_tags
            element.at = element.last = k
            if element.parent:
                element.parent.children.append(element)
        for element in reversed(self.elements[1:]):
            above = element.parent
            above.chars += element.chars
            above.link_chars += element.chars if element.tag == "a" else element.link_chars
            above.tags += element.tags
            above.last = max(above.last, element.last)

    def _marks(self, inside: Element) -> list[Element]:
        """The outermost marks inside an element."""
        marks, k = [], inside.at + 1
        while k <= inside.last:
            if self.elements[k].is_mark():
                marks.append(self.elements[k])
                k = self.elements[k].last
            k += 1
        return marks

    def main_text(self) -> str:
        def weight(element: Element) -> tuple[float, int]:
            return element.density_sum(), -element.begin

        # An inline element never holds an article, only words of the text around it.
        best = max((element for element in self.elements if element.tag not in INLINE), key=weight)
        if best.density_sum() < RUNNING_TEXT:
            best = max([mark for mark in self._marks(self.body) if mark.chars] or [best], key=weight)
        path = [best]
        while path[-1].parent:
            path.append(path[-1].parent)
        on_path, thinnest = set(path), min(element.density() for element in path)
        around = [element for element in path if element.is_mark()]
        inner = self._marks(best)
        if around:
            chosen = [around[-1], *[mark for mark in self._marks(self.body) if mark not in on_path and mark.density() >= thinnest]]
        elif 2 * sum(mark.chars for mark in inner) > best.chars:
            chosen = [mark for mark in inner if mark.density() >= thinnest] or inner
        else:
            chosen = [best, *[child for above in path[1:] for child in above.children if child not in on_path and child.density() >= thinnest]]
        # An article is whole, but around articles there may be teasers of others.
        teasers = [mark for part in chosen if part.tag != "article" for mark in self._marks(part)
                   if mark not in on_path and mark.density() < thinnest]
        for teaser in teasers:
            self.text[teaser.begin : teaser.end] = [" "] * (teaser.end - teaser.begin)
        chosen.sort(key=lambda element: element.begin)
        return " ".join(" ".join("".join(self.text[e.begin : e.end]) for e in chosen).split())


def main_text(html: str | None) -> str:
    """The article of one page, white space normalised; empty for a page without text."""
    return Page(html).main_text() if html else ""


def _extract(batches):
    for batch in pieces(batches, "html"):
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page; needs page_id, url and html, ignores other columns. A null page has empty text."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return map_arrow(rows, _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
