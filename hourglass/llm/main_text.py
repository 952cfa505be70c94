"""The main text of a web page by scoring its element tree.

Every paragraph gives points for its length and its commas to the elements
around it, less the more of it is links.  The element with the most points
holds the article; it is kept with those of its siblings that read like text,
and with the headings, paragraphs and lists beside it and the elements around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import ship_with_tasks
from hourglass.sources.tables import read_table

#: Elements that end a line of text, elements without an end tag, and elements that are never part of an article.
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNWANTED = frozenset("aside button dialog footer head iframe nav noscript object script select style svg template textarea title".split())
#: Words in a class, id or role that mark such elements, too.  A form or an element marked so stays if it holds this
#: share of the page's text, as a form around the whole page or a class like "has-sidebar" does; comments never stay.
PARDONED_SHARE = 0.5
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?=$|[\s_-])", re.I)
HEADER_WORDS = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?=$|[\s_-])", re.I)
UNWANTED_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|consent|cookies?|footer|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])", re.I)
#: What an element's start ends first, up to the nearest element of the second group.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Elements that hold text of their own, however short.
TEXTS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 ul ol dl table figure".split())
#: A sibling of the best element stays with this share of its points, and any text around it with few links.
SIBLING_SHARE, FEW_LINKS = 0.2, 0.25


class PageTree(HTMLParser):
    """Elements in page order, each with its parent, and the blocks of text between their tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.unwanted, self.doubtful = ["#page"], [0], [False], [False]
        self.open, self.open_tags = [0], Counter()
        self.blocks: list[tuple[int, list[str], list[int]]] = []
        self.fresh, self.links = True, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_open({"p"}, {"table", "td", "th", "button"})
            self.fresh = True
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag in ("br", "td", "th"):
            self.handle_data(" ")
        if tag in VOID:
            return
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        outermost = tag in ("html", "body", "main", "article")
        in_article = self.open_tags["article"] or self.open_tags["main"]  # where a header has the title
        named = not outermost and bool(UNWANTED_WORDS.search(marks)) or tag == "form" \
            or not outermost and not in_article and (tag == "header" or bool(HEADER_WORDS.search(marks)))
        doubtful = named and tag in BLOCKS and tag != "header"
        named = named and not doubtful or tag in UNWANTED or not outermost and bool(COMMENT_WORDS.search(marks)) or any(k == "hidden" for k, _ in attrs)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.unwanted.append(self.unwanted[self.open[-1]] or named)
        self.doubtful.append(doubtful)
        self.open.append(len(self.tags) - 1)
        self.open_tags[tag] += 1
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # "/>" ends nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self.fresh |= tag in BLOCKS
        self._end_open({tag}, set())

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element among ``tags`` with all inside it, unless one of ``within`` stands between."""
        if not any(self.open_tags[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag in tags:
                ended = Counter(self.tags[x] for x in self.open[i:])
                self.open_tags -= ended
                self.links -= ended["a"]
                del self.open[i:]
                return
            if tag in within:
                return

    def handle_data(self, data: str) -> None:
        if self.unwanted[self.open[-1]]:
            return
        if self.fresh:
            self.blocks.append((next(x for x in reversed(self.open) if self.tags[x] in BLOCKS or x == 0), [], [0]))
            self.fresh = False
        _, parts, in_links = self.blocks[-1]
        parts.append(data)
        if self.links:
            in_links[0] += len(data.strip())


def without_doubtful(page: PageTree, blocks: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The blocks outside of doubtful elements, unless such an element holds much of the page's text and every <article> and <main>."""
    held, articles = [0] * len(page.tags), [int(tag in ("article", "main")) for tag in page.tags]
    for at, text, _ in blocks:
        held[at] += len(text)
    for i in range(len(held) - 1, 0, -1):  # an element comes after its parent
        held[page.parents[i]] += held[i]
        articles[page.parents[i]] += articles[i]
    gone = [False] * len(held)
    for i in range(1, len(held)):
        gone[i] = gone[page.parents[i]] or page.doubtful[i] and (held[i] < PARDONED_SHARE * held[0] or articles[i] < articles[0])
    return [block for block in blocks if not gone[block[0]]]


def main_text(html: str | None) -> str:
    """The article of the page: blocks in page order with an empty line between them; empty if there is none."""
    page = PageTree(html or "")
    blocks = without_doubtful(page, [(at, text, links[0]) for at, parts, links in page.blocks if (text := " ".join("".join(parts).split()))])
    n = len(page.tags)
    points, chars, linked = [0.0] * n, [0] * n, [0] * n
    for at, text, links in blocks:
        gained = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, links / len(text)))
        holder = page.parents[at] if page.tags[at] in ("p", "pre", "li", "blockquote") or page.tags[at][:1] == "h" else at
        points[holder] += gained
        points[page.parents[holder]] += gained / 2 if holder else 0
        chars[at] += len(text)
        linked[at] += links
    for i in range(n - 1, 0, -1):
        chars[page.parents[i]] += chars[i]
        linked[page.parents[i]] += linked[i]
    density = [linked[i] / chars[i] if chars[i] else 0.0 for i in range(n)]
    worth = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(n), key=lambda i: (worth[i], -i))
    around = best
    while around and page.tags[around] not in ("article", "main"):
        around = page.parents[around]
    best, marked = around or best, around > 0

    # Titles and leads stand beside the best element or beside those around it; an <article> or <main> needs no wider search than <main>.
    outer, at = set(), best
    while at and page.tags[at] != "main":
        at = page.parents[at]
        outer.add(at)
    if marked and not any(page.tags[i] == "main" for i in outer):
        outer &= {page.parents[best]}
    kept, near = [best == 0] + [False] * (n - 1), [False] * n
    for i in range(1, n):
        beside = best and page.parents[i] == page.parents[best] and chars[i]
        near[i] = i not in outer and (page.parents[i] in outer or bool(near[page.parents[i]] and not marked))
        text = near[i] and page.tags[i] in TEXTS and density[i] < FEW_LINKS
        kept[i] = i == best or bool(beside and worth[i] >= SIBLING_SHARE * worth[best]) or text or kept[page.parents[i]]
    bare = lambda at, text, links: not marked and at in outer and links < FEW_LINKS * len(text)
    return "\n\n".join(text for at, text, links in blocks if kept[at] or bare(at, text, links))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``pages`` (page_id, url, html) give page_id, url, text and n_chars.

    One row per row of ``pages``; a null html counts as empty and has an empty
    text.  Other columns are ignored.
    """
    ship_with_tasks(__name__)

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    text = F.pandas_udf(extract, "string")(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def extract_main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the stored web pages."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
