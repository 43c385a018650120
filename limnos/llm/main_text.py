"""Main text of web pages, chosen by the text-to-tag ratio of their lines.

A streaming parser turns a page into lines, one for each block of text, and notes how much
text stands against how many tags in each.  The ratios are smoothed with a Gaussian, and lines
above the page's own threshold form clusters.  The parts of the page that hold a cluster are its
content, and every line of them is kept, short ones too.  Menus, notices, adverts, comments
and other parts marked as such never count as text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches
from limnos.sources.tables import read_table

#: Elements whose start and end break a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold the text of an article.
ASIDE = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script "
    "select style svg template textarea title".split())
#: Words in a class, id or role that mark a part beside the article.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs "
    "complementary comment comments commentlist consent contentinfo cookie cookies copyright dialog disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promoted promotion related replies respond search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar "
    "widget widgets".split())
#: Elements that hold the article where a page has them.
MAIN = frozenset(("article", "main"))
#: Elements that part a page without them.
PARTS = frozenset(("body", "div", "section", "table", "td"))

NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names that say how a page is laid out, such as ``no-sidebar``, not what a part holds.
LAYOUT_NAMES = re.compile(r"\S*\b(?:no|with|without|has)[-_]\S*", re.IGNORECASE)
#: Weights of a line's neighbours, two on each side.
GAUSSIAN = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class PageLines(HTMLParser):
    """Lines of a page: text, number of tags, and the part of the page that each is in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, aside, part, in the article
        self.lines: list[tuple[str, int, int, bool]] = []
        self.pieces: list[str] = []
        self.tags = self.parts = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            _, aside, part, main = self.open[-1] if self.open else ("", False, 0, False)
            self.lines.append(("" if aside else text, self.tags, part, main))
        self.pieces, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self._end_paragraph()
        self.tags += 1
        if tag in EMPTY:
            self.pieces.append(" ")
            return
        if tag == "body":
            self.open.clear()
        _, aside, part, main = self.open[-1] if self.open else ("", False, 0, False)
        if tag == "main":
            aside = False  # what was left open before it doesn't reach into it
        if tag in MAIN and not main or tag in PARTS and not main:
            self.parts += 1
            part = self.parts
        main = main or tag in MAIN
        named = tag not in ("html", "body") and self._is_aside(attrs)
        aside = aside or tag in ASIDE or tag == "header" and not main or named
        self.open.append((tag, aside, part, main))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Declarations such as ``<![if x]>`` are comments, whatever they hold."""
        return self.parse_bogus_comment(i)

    def _end_paragraph(self) -> None:
        """A block that starts inside an open paragraph ends it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == "p":
                del self.open[at:]
            elif self.open[at][0] not in BLOCKS:
                continue
            break

    @staticmethod
    def _is_aside(attrs: list[tuple[str, str | None]]) -> bool:
        for name, value in attrs:
            if name == "hidden":
                return True
            if name in ("class", "id", "role") and value:
                if any(part.lower() in ASIDE_NAMES for part in NAME_PARTS.findall(LAYOUT_NAMES.sub(" ", value))):
                    return True
        return False


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty for null and for pages without text."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines
    if any(main and text for text, _, _, main in lines):
        lines = [(text if main else "", tags, part, main) for text, tags, part, main in lines]
    ratios = np.array([len(text) / max(1, tags) for text, tags, _, _ in lines])
    if not ratios.any():
        return ""
    smooth = np.convolve(ratios, GAUSSIAN / GAUSSIAN.sum())[2 : len(ratios) + 2]
    smooth[ratios == 0] = 0
    clustered = smooth >= min(smooth.std(), smooth.max())
    chosen = {part for (text, _, part, _), content in zip(lines, clustered) if content and text}
    return "\n".join(text for text, _, part, _ in lines if text and part in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of each row of ``pages``.

    The whole page is read, whatever its length.  Null html gives an empty text, repeated rows
    are kept, and other columns are not read.
    """
    def extract(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())}

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    return (map_batches(pages, extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every delivered web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
