"""The main text of web pages, by wrappers induced from the pages of each host.

A wrapper is one tree for all pages of a host. Page trees are aligned with it
by simple tree matching, and every node learns whether its text is the same on
all pages. Such constant nodes are the host's template; what varies from page
to page is content. Menus, adverts and other parts that vary as well are told
by their tags, names and links.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import saved
from eventlens.llm.page_trees import CHARS, CHILDREN, HASH, KEY, LINKED, PAGES, VARIES, Element, match, merge, parse, tree
from eventlens.session import table_path

# A text is template if at least so many pages of a host have it, and all that have its node.
TEMPLATE_PAGES = 5
# Wrappers are first merged in so many groups a host.
_SALTS = 64
# A task passes on its wrappers when it holds so many.
_HELD = 4096
_BROADCAST_BYTES = 1 << 25

_WRAPPERS = "host string, salt int, wrapper string"
_ARROW = pa.schema([("host", pa.string()), ("salt", pa.int32()), ("wrapper", pa.string())])

Batches = Iterator[pa.RecordBatch]


def _rows(wrappers: dict[str, list], salt: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"host": host, "salt": salt, "wrapper": json.dumps(x)}
                                       for host, x in wrappers.items()], _ARROW)


def _induce(batches: Batches) -> Batches:
    """One wrapper for each host among a task's pages."""
    held, salt = {}, TaskContext.get().partitionId() % _SALTS
    for batch in batches:
        for host, page in zip(*batch.columns):
            host, page = host.as_py(), tree([parse(page.as_py())[0]])
            held[host] = merge(held[host], page) if host in held else page
            if len(held) >= _HELD:
                yield _rows(held, salt)
                held = {}
    yield _rows(held, salt)


def _common(node: list, pages: int) -> list:
    """Without nodes that fewer than a thousandth of the pages have, so that no wrapper grows with its host."""
    return [*node[:CHILDREN], [_common(x, pages) for x in node[CHILDREN] if 1000 * x[PAGES] >= pages]]


def _merge(table: pa.Table) -> pa.Table:
    wrapper = None
    for row in table.column("wrapper"):
        page = json.loads(row.as_py())
        wrapper = page if wrapper is None else merge(wrapper, page)
    return pa.Table.from_batches([_rows({table.column("host")[0].as_py(): _common(wrapper, wrapper[PAGES])}, 0)])


def _template(node: list, pages: int) -> tuple[list | None, int, int]:
    """The nodes of a wrapper that are template or menu or lead to one, and the characters of constant and of all text."""
    text = node[KEY][1:] == "#"
    constant = text and node[HASH] != VARIES and node[PAGES] >= pages
    menu = text and node[PAGES] >= pages and 2 * node[LINKED] > node[CHARS]
    below = [_template(x, pages) for x in node[CHILDREN]]
    kept = [x for x, _, _ in below if x]
    return ([*node[:CHILDREN], kept] if constant or menu or kept else None,
            sum(x for _, x, _ in below) + constant * node[CHARS], sum(x for _, _, x in below) + node[CHARS])


def _reduce(pages: int) -> Callable[[Batches], Batches]:
    """Wrappers cut down to what they remove from pages; hosts whose text is mostly constant hold copies, and no template."""
    def emit(batches: Batches) -> Batches:
        for batch in batches:
            out = {}
            for host, text in zip(batch.column(0), batch.column(1)):
                found, constant, chars = _template(json.loads(text.as_py()), pages)
                if found and 2 * constant < chars:
                    out[host.as_py()] = found
            yield _rows(out, 0)
    return emit


def induce_wrappers(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """For ``host`` and ``html`` columns without nulls: the ``wrapper`` of each host that has a template."""
    partial = pages.select("host", "html").mapInArrow(_induce, _WRAPPERS)
    merged = partial.groupBy("host", "salt").applyInArrow(_merge, _WRAPPERS).groupBy("host").applyInArrow(_merge, _WRAPPERS)
    return merged.select("host", "wrapper").mapInArrow(_reduce(template_pages), _WRAPPERS).select("host", "wrapper")


def _removed(wrapper: list, page: list, pairs: list[tuple], out: dict[int, bool]) -> None:
    """Note the text nodes of a page that its wrapper has: true for template, false for text that is mostly links."""
    for i, j, below in pairs:
        known, node = wrapper[CHILDREN][i], page[CHILDREN][j]
        if known[KEY][1:] == "#":
            out[id(node)] = known[HASH] != VARIES
        _removed(known, node, below, out)


def main_text(page: str, wrapper: list | None = None) -> str:
    """The text of a page's article: its blocks with an empty line between them."""
    root, blocks = parse(page)
    level, removed = max((x.article for x in blocks), default=0), {}
    if wrapper:
        whole = tree([root])
        _removed(wrapper, whole, match(wrapper, whole)[1], removed)

    def content(block: Element) -> bool:
        template = removed.get(id(block.node))
        return block.article == level and not template and (template is None or level > 0)
    return "\n\n".join(x.text for x in blocks if content(x))


def _extract(batches: Batches) -> Batches:
    last = wrapper = None
    for batch in batches:
        texts = []
        for page, stored in zip(batch.column(2), batch.column(3)):
            stored = stored.as_py()
            if stored != last:
                last, wrapper = stored, stored and json.loads(stored)
            texts.append(main_text(page.as_py(), wrapper))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["id", "url", "text"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Each page's main text: ``id``, ``url`` and ``text``.

    Where a page has an ``article`` or ``main`` element, its text is what that
    holds, else all of the page. Left out of it are menus, headers, footers,
    asides, notices, adverts, forms and comments, and texts that every page of
    the host has at the same place, if ``template_pages`` or more do. Character
    references are decoded and white space within a block is one space.

    A null or empty page has an empty text. Pages with a null URL, or one
    without a host, have no wrapper. Each row has its own result, also where ids
    are null or repeated; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(url_column, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(html_column, F.lit("")).alias("html"), F.when(host != "", host).alias("host"))
    wrappers = saved(induce_wrappers(rows.where("host is not null and html <> ''"), template_pages))
    few = (wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0) <= _BROADCAST_BYTES
    return (rows.join(F.broadcast(wrappers) if few else wrappers, "host", "left")
            .select("id", "url", "html", "wrapper").mapInArrow(_extract, "id long, url string, text string"))


def run_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages, and its length in code points."""
    texts = extract_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return texts.withColumnRenamed("id", "page_id").withColumn("n_chars", F.char_length("text").cast("long"))
