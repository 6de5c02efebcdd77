"""The main text of web pages, by a style tree of each site.

All pages of a host are merged into one tree: elements with the same names on the same
way down from the root are one node. A node is important where its layout or its texts
differ from page to page, and furniture where they repeat: its importance is the larger of
two entropies, that of its layouts and that of the texts in its branch, each relative to the
pages that have the node. What the markup says of itself (``nav``, ``article``,
class names) counts as the evidence of so many further pages, so a site with few pages
is judged by its markup and a large one by its tree. Branches of low importance are
removed from every page; all other text stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartwise.llm.page_tree import MAIN, NOISE, UNKNOWN, Element, read_page
from chartwise.llm.storage import stored
from chartwise.llm.tables import read_table

#: Pages that a stated role counts for. Content without one is taken as important until some pages repeat it.
STATED_PAGES, ASSUMED_PAGES = 1000, 4
LEAST_IMPORTANCE = 0.5
#: Longer texts repeat as a whole or not at all; shorter ones are compared sentence by sentence.
LONG_TEXT = 200
#: Rows of evidence, and pages, per Arrow batch.
ROWS, PAGES = 20_000, 200
SENTENCE_END = re.compile(r"[.!?:;|·•–—]+\s+|\s[|·•–—]\s")

SITE = "xxhash64(lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)))"
EVIDENCE = "site long, page long, node long, value long, layout boolean, role int, path array<long>"


def _hash(text: str) -> int:
    return xxh64_intdigest(text) >> 1


def inherited_roles(elements: list[Element]) -> list[int]:
    """Everything within the main content belongs to it, unless it says otherwise."""
    roles: list[int] = []
    for e in elements:
        roles.append(MAIN if e.role == UNKNOWN and e.parent >= 0 and roles[e.parent] == MAIN else e.role)
    return roles


def page_evidence(html: str) -> Iterator[tuple]:
    """(page, node, value, layout, role, path) for the layout of every node of a page and for every text in it.

    ``page`` stands for the page's longest text, so copies of an article count as one page.
    """
    elements, blocks = read_page(html)
    if not blocks:
        return
    page = _hash(max((text for _, text in blocks), key=len))
    children: list[list[int]] = [[] for _ in elements]
    for e in elements:
        if e.parent >= 0 and children[e.parent][-1:] != [e.node]:
            children[e.parent].append(e.node)
    first = {e.node: i for i, e in reversed([*enumerate(elements)])}
    roles = inherited_roles(elements)
    for node, i in first.items():
        path, at = [], i
        while at >= 0:
            path.append(elements[at].node)
            at = elements[at].parent
        yield page, node, _hash(str(children[i])), True, roles[i], path
    for at, text in blocks:
        for piece in SENTENCE_END.split(text) if len(text) < LONG_TEXT else [text]:
            if piece:
                yield page, elements[at].node, _hash(piece), False, None, None


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 4 + [pa.bool_(), pa.int32(), pa.list_(pa.int64())]
    names = [column.split()[0] for column in EVIDENCE.split(", ")]
    for batch in batches:
        rows: list[tuple] = []
        for site, html in zip(batch.column("site").to_pylist(), batch.column("html"), strict=True):
            rows += [(site, *row) for row in page_evidence(html.as_py() or "")]
            if len(rows) >= ROWS:
                yield _batch(rows, kinds, names)
                rows = []
        if rows:
            yield _batch(rows, kinds, names)


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def node_importance(pages: DataFrame) -> DataFrame:
    """(site, node, role, pages, importance) for every node of the style tree of each site.

    ``pages`` has (site, html). Layouts and texts are counted before any two nodes meet, so
    a site with most of the pages spreads like all others.
    """
    seen = pages.select("site", "html").mapInArrow(_evidence, EVIDENCE).dropDuplicates(["site", "page", "node", "value", "layout"])
    values = seen.groupBy("site", "node", "value", "layout").agg(F.count("*").alias("n"), F.any_value("role", True).alias("role"), F.any_value("path", True).alias("path"))
    nodes = values.groupBy("site", "node").agg(
        F.expr("sum(if(layout, n, 0)) AS pages"),
        F.expr("sum(if(layout, n * ln(n), 0)) AS layouts"),
        F.expr("count_if(NOT layout) AS texts"),
        F.expr("sum(if(layout, 0, ln(n))) AS repeats"),
        F.any_value("role", True).alias("role"),
        F.any_value("path", True).alias("path"),
    )
    # An entropy is relative to the largest one possible; with a single page nothing is known to repeat.
    own = nodes.selectExpr(
        "site", "node", "path", "role", "pages", "texts",
        "if(pages > 1, ln(pages) - layouts / pages, 0) / greatest(ln(pages), 1e-9) AS varied_layout",
        "texts - if(pages > 1, repeats / ln(pages), 0) AS varied_texts",
    )
    branches = own.select("site", F.explode("path").alias("branch"), *own.columns[1:]).groupBy("site", F.col("branch").alias("node")).agg(
        *[F.expr(f"max(if(node = branch, {c}, NULL)) AS {c}") for c in ("role", "pages", "varied_layout")],
        F.expr("sum(varied_texts) / greatest(sum(texts), 1) AS varied_texts"),
    )
    stated = F.when(F.col("role") == UNKNOWN, ASSUMED_PAGES).otherwise(STATED_PAGES)
    measured = F.when(F.col("pages") > 1, F.greatest("varied_layout", "varied_texts")).otherwise(1.0)
    importance = (F.col("pages") * measured + F.when(F.col("role") == NOISE, 0).otherwise(stated)) / (F.col("pages") + stated)
    return branches.select("site", "node", "role", "pages", importance.alias("importance"))


def main_text(html: str, overruled: set[int]) -> str:
    """The text of a page without its furniture, blocks joined by an empty line.

    ``overruled`` are nodes of the site's tree whose importance contradicts their markup.
    """
    elements, blocks = read_page(html)
    removed: list[str] = []  # per element the tag that removed it, or nothing
    for e in elements:
        above = removed[e.parent] if e.parent >= 0 else ""
        if above == "form" and e.role == MAIN:
            above = ""  # some sites wrap the whole page in one form
        removed.append(above or (e.tag if (e.role == NOISE) != (e.node in overruled) else ""))
    return "\n\n".join(text for at, text in blocks if not removed[at])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), PAGES):
            part = batch.slice(at, PAGES)
            overruled = part.column("overruled").to_pylist()
            texts = [main_text(html.as_py() or "", set(nodes or ())) for html, nodes in zip(part.column("html"), overruled, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html), text being the page's main text.

    NULL and empty html give an empty text. Pages without a host in their url form one site.
    Repeated rows each give a row; copies of a page don't count as further evidence.
    """
    sited = pages.select("page_id", "url", "html", F.expr(SITE).alias("site"))
    furniture = (F.col("importance") < LEAST_IMPORTANCE) != (F.col("role") == NOISE)
    # Only nodes on which tree and markup differ are passed on; few do, and each stands for several pages.
    overruled = stored(node_importance(sited).where(furniture).groupBy("site").agg(F.collect_set("node").alias("overruled")), "page_furniture")
    return sited.join(overruled, "site", "left").select("page_id", "url", "html", "overruled").mapInArrow(_texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
