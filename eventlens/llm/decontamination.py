"""Benchmark passages in documents: a prefix-filtered containment join in DataFrame operations.

A benchmark item is cut into windows of ten consecutive words. A window can only
occur where its rarest word does, so that word is the join prefix: documents
are matched on it alone, the word's position gives the one place where the
window could start, and the words there are compared in full. Word counts come
from all documents; windows with a word that no document has are dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.components import saved
from eventlens.session import table_path

WINDOW_WORDS = 10
# Windows broadcast at once, a few hundred bytes each. A larger benchmark is matched in parts of this size.
PART_WINDOWS = 100_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_array(text: Column) -> Column:
    """Words of ASCII letters, digits and any other characters beyond ASCII, A-Z lower-cased.

    The first and last element are empty where the text starts or ends between words.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _BETWEEN_WORDS)


def item_windows(benchmark: DataFrame, item_column: str, text_column: str, size: int) -> DataFrame:
    """Distinct windows per item: ``item``, ``window`` (its words, space-joined) and ``words``."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"),
                             F.array_remove(word_array(F.col(text_column)), "").alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - size + 1))
    return (items.where("item is not null and size(all) > 0")
            .select("item", "all", F.explode(starts).alias("start"))
            .select("item", F.slice("all", F.col("start"), size).alias("words"))
            .select("item", F.concat_ws(" ", "words").alias("window"), "words").distinct())


def contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``documents``: ``id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window of any item;
    an item of fewer words is one window. ``items`` are the sorted ids, as
    strings, of the items with an occurrence. Null and empty texts have no
    words and are clean. Items with a null id or without words are ignored, and
    items that repeat an id are one item. Every input row gives one row, also
    where ids are null or repeated. Other columns are ignored.
    """
    windows = saved(item_windows(benchmark, item_column, item_text_column, window_words))
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("digest"),
                             F.col(text_column).alias("text"))
    parts = 1 + windows.count() // PART_WINDOWS
    hits = saved(reduce(DataFrame.union, [
        _occurrences(texts, windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part))
        for part in range(parts)]))

    row = ["id", "digest"]
    before = Window.partitionBy(*row).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start")))
    covered = (hits.select(*row, "start", "end").distinct().select(*row, F.greatest(F.lit(0), new).alias("new"))
               .groupBy(*row).agg(F.sum("new").alias("n_hit")))
    items = hits.groupBy(*row).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    found = covered.join(items, covered.id.eqNullSafe(items.id) & (covered.digest == items.digest)).select(
        covered.id.alias("hit_id"), covered.digest.alias("hit_digest"), "n_hit", "items")
    counted = texts.select(*row, F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
                           .alias("n_words"))
    return (counted.join(found, counted.id.eqNullSafe(found.hit_id) & (counted.digest == found.hit_digest), "left")
            .select("id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the given windows occur: ``id``, ``digest``, ``start``, ``end`` (exclusive) and the window's ``items``."""
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    counts = (texts.select(F.explode(word_array(F.col("text"))).alias("word"))
              .join(F.broadcast(vocabulary), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n")))
    placed = windows.select("window", "words", F.posexplode("words").alias("offset", "word"))
    rarest = saved(placed.join(F.broadcast(counts), "word", "left").groupBy("window", "words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rare"))
        .where("rare.n > 0").select("window", "words", F.col("rare.word").alias("word"), "rare.offset"))
    known = (rarest.join(windows.groupBy("window").agg(F.collect_set("item").alias("items")), "window")
             .select("word", "offset", "words", "items"))
    placed = texts.select("id", "digest", word_array(F.col("text")).alias("all")).select(
        "id", "digest", "all", F.posexplode("all").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.size("words") <= F.size("all"))
    same = F.slice("all", F.when(inside, start + 1).otherwise(1), F.size("words")) == F.col("words")
    return (placed.join(F.broadcast(known), "word").where(inside & same)
            .select("id", "digest", start.alias("start"), (start + F.size("words")).alias("end"), "items"))


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words in every document, with a digest of the items they come from."""
    found = contamination(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
