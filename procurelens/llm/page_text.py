"""Main text of web pages: markup gives the article, repetition across a host the rest.

Text inside an ``article`` or ``main`` element is kept whole. Text in menus, headers,
footers, sidebars, notices, adverts, forms and comments is recognised by element, role or
class and dropped. What remains is text that the markup leaves open. For it, all pages of a
host are compared: every run of a few tokens outside articles is counted over the whole host, and
runs that occur on several pages are boilerplate, however large the host. Other text stays.
Pages with an article element keep only the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.url_rules import with_url_parts
from procurelens.session import materialize

RUN_TOKENS = 8
RUN_PAGES = 3
# Characters of text after which a task hands on what it has parsed.
BATCH_CHARACTERS = 1 << 20

# HTML elements without readable text, page furniture, and elements that start a block.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "head", "select", "button", "textarea"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
BLOCKS = set("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
             "tr ul".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
FURNITURE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|modal|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])")
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^<>]*>""", re.S)
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
ARTICLE, OPEN = "a", "o"


def page_blocks(page: str) -> list[tuple[str, str]]:
    """(zone, text) of every block outside furniture, in page order; zone is ARTICLE or OPEN."""
    blocks, parts = [], []
    articles, skipped, depth, at = 0, "", 0, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((ARTICLE if articles else OPEN, text))
        parts.clear()

    while tag := TAG.search(page, at):
        if not skipped:
            parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if skipped == "p" and name in BLOCKS and (name != "p" or not tag[1]):
            skipped = ""  # a paragraph ends where the next block starts or its parent ends
        if skipped:
            if name == skipped:
                depth += -1 if tag[1] else 1
                skipped = skipped if depth else ""
            continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            parts.append(" ")
        if name in ("article", "main"):
            articles = max(0, articles + (-1 if tag[1] else 1))
        elif not tag[1] and name not in VOID and not tag[3].endswith("/"):
            if name in SILENT:
                end = re.compile(rf"(?i)</{name}\s*>").search(page, at)
                at = end.end() if end else len(page)
            elif name not in ("html", "body") and (
                    name in FURNITURE and not (articles and name == "header")
                    or any(FURNITURE_NAMES.search(x.strip("\"'")) for x in NAMED.findall(tag[3]))):
                skipped, depth = name, 1
    if not skipped:
        parts.append(page[at:])
    flush()
    return blocks


def token_runs(host: Column, text: Column, run: int = RUN_TOKENS) -> Column:
    """Array with a hash of ``host`` and ``run`` tokens for every token of ``text`` that so many start at."""
    def hashes(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(tokens) - (run - 1))
        return F.when(F.size(tokens) >= run, F.transform(starts, lambda start: F.xxhash64(host, F.slice(tokens, start, run))))

    # The array of one element lets every run refer to the same split text.
    return F.get(F.transform(F.array(F.split(text, "[ \n]")), hashes), F.lit(0))


def without_runs(text: str, starts: list[int], run: int = RUN_TOKENS) -> str:
    """``text`` without the ``run`` tokens from each of ``starts`` on; blocks left empty go too."""
    covered = {start + i for start in starts for i in range(run)}
    kept, at = [], 0
    for block in text.split("\n"):
        tokens = block.split(" ")
        kept.append(" ".join(token for i, token in enumerate(tokens, at) if i not in covered))
        at += len(tokens)
    return "\n".join(filter(None, kept))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(``page_id``, ``url``, ``text``) of every row; an empty or NULL page has an empty text.

    Blocks are joined by a line feed in page order, white space within a block is one space
    and character references are decoded. Runs of tokens are counted by host and run, so a host of
    any size is spread over tasks.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, opens, start, size = [], [], 0, 0
            for row, html_text in enumerate(batch.column("html"), 1):
                blocks = page_blocks(html_text.as_py() or "")
                article, rest = ("\n".join(text for zone, text in blocks if zone == wanted) for wanted in (ARTICLE, OPEN))
                articles.append(article if article or not rest else None)
                opens.append(rest or None)
                size += len(article) + len(rest)
                if size > BATCH_CHARACTERS or row == batch.num_rows:
                    part = batch.slice(start, row - start)
                    yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"),
                                           "text": pa.array(articles, pa.string()), "open": pa.array(opens, pa.string())})
                    articles, opens, start, size = [], [], row, 0

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_runs(text.as_py(), starts.as_py() or []) for text, starts in zip(batch.column("open"), batch.column("starts"), strict=True)]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    kind = pages.schema[page_id].dataType.simpleString()
    # Page ids may repeat, so each written row gets a number of its own.
    parsed = materialize(
        pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"))
        .mapInArrow(parse, f"page_id {kind}, url string, text string, open string")
        .withColumn("row", F.monotonically_increasing_id()), "parsed-pages")

    runs = with_url_parts(parsed.where("open IS NOT NULL"), "url").select(
        "row", F.col("text").isNull().alias("undecided"), token_runs(F.col("host"), F.col("open")).alias("runs"))
    boilerplate = (runs.select(F.explode(F.array_distinct("runs")).alias("run"))
                   .groupBy("run").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= RUN_PAGES).select("run"))
    starts = (runs.where("undecided").select("row", F.posexplode("runs").alias("start", "run"))
              .join(boilerplate, "run").groupBy("row").agg(F.collect_list("start").alias("starts")))
    undecided = parsed.where("text IS NULL").join(starts, "row", "left").select("page_id", "url", "open", "starts")
    return (parsed.where("text IS NOT NULL").select("page_id", "url", "text")
            .unionByName(undecided.mapInArrow(clean, f"page_id {kind}, url string, text string")))
