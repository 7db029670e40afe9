"""Exact Jaccard join of documents on word shingles, as a grouped prefix join.

Every document is the set of its distinct five-word shingles. Shingles have one
global order, common ones last. Two sets that are similar enough share one of
the first shingles of each, their prefixes, so only prefixes are matched:

1. Documents with equal sets are one class. Each class is linked with the
   smallest class that shares one of its three smallest hashes, where their
   sets are verified to be similar. That joins large groups of near copies
   with a few links per document.
2. Classes with identical prefix and size form one group. Groups that share a
   prefix shingle at positions that still allow enough overlap, and that
   aren't in one component yet, are expanded into pairs of members.
3. These pairs are verified on the whole sets, and the links give components.

Pairs inside one component are never expanded, so a group of copies costs work
in proportion to its size. No pair of different components is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import components, rows_with, saved
from eventlens.llm.counts import PACKED, dealt_counts, packed_rows, write_counts, written
from eventlens.llm.files import Table, new_folder
from eventlens.llm.memory import lean
from eventlens.llm.textbytes import from_planes, ngram_hashes, planes, slices, word_hashes
from eventlens.session import table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

_RUN = 1 << 21
_PAIRS = 1 << 20

Batches = Iterator[pa.RecordBatch]


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row; a row of fewer words is one shingle, an empty one none."""
    for part in slices(column):
        words, rows = word_hashes(part)
        grams = ngram_hashes(words, size)
        for first, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if end - first >= size:
                found = np.sort(grams[first:end - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield ngram_hashes(words[first:end], max(1, end - first)) ^ np.uint64(end - first)


def _repeated(size: int, shards: int) -> Callable[[Batches], Batches]:
    """Shingles that occur in several documents of a run of documents, with their number."""
    def count(batches: Batches) -> Batches:
        held, total = [], 0

        def flush() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            found, counts = found[counts > 1], counts[counts > 1]
            return packed_rows(dealt_counts(found, counts, found >> np.uint64(32), shards, 1 << 32))

        for batch in batches:
            for found in _sets(batch.column(0), size):
                held.append(found)
                total += len(found)
                if total >= _RUN:
                    yield flush()
                    held, total = [], 0
        if held:
            yield flush()
    return count


def common_shingles(texts: DataFrame, size: int = SHINGLE_WORDS) -> list[str]:
    """Files of the shingles that documents of one text column share, with about how many hold each."""
    total = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    folder = new_folder(texts.sparkSession, "common-shingles")
    shards = 1 + total // (64 * _RUN)
    return [x.file for x in written(texts.mapInArrow(lean(_repeated(size, shards)), PACKED).groupBy("shard")
                                    .applyInArrow(write_counts(folder), PACKED))]


def _prefixes(size: int, percent: int, common: list[str]) -> Callable[[Batches], Batches]:
    def emit(batches: Batches) -> Batches:
        table = Table(common, 1)
        for batch in batches:
            held, total, first = [], 0, 0
            for row, found in enumerate(_sets(batch.column(1), size), 1):
                held.append(found)
                total += len(found)
                if total >= _RUN // 2 or row == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, row - first), *_shingled(held, percent, table)],
                        ["id", "n", "set_key", "heads", "prefix", "prefix_key"])
                    held, total, first = [], 0, row
    return emit


def _shingled(sets: list[np.ndarray], percent: int, common: Table) -> list[pa.Array]:
    """Size, digest, three smallest hashes, prefix and prefix digest of each set; shared shingles come last."""
    distinct, back = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.split(common.find(distinct)[1][0][back], np.cumsum([len(x) for x in sets])[:-1])
    prefixes = []
    for found, counts in zip(sets, often):
        length = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
        prefixes.append((found[np.argsort(counts, kind="stable")] if counts.any() else found)[:length].tobytes())
    return [pa.array([len(x) for x in sets], pa.int64()),
            pa.array([blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
            pa.array([x[:3].view(np.int64) for x in sets], pa.list_(pa.int64())), pa.array(prefixes, pa.binary()),
            pa.array([blake2b(x, digest_size=16).digest() for x in prefixes], pa.binary())]


def _whole_sets(size: int) -> Callable[[Batches], Batches]:
    def emit(batches: Batches) -> Batches:
        for batch in batches:
            found = [x.tobytes() for x in _sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])
    return emit


def _similar(percent: int) -> Callable[[Batches], Batches]:
    def check(batches: Batches) -> Batches:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.sort(np.concatenate((left, right)))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return check


def verified(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole shingle sets are similar enough."""
    pairs = saved(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")))
    sets = saved(rows_with(texts, "id", ids).select("id", "text").mapInArrow(lean(_whole_sets(size)), "id long, shingles binary"))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(lean(_similar(percent)), "a long, b long"))


_POSTING = {"shingle": np.uint64, "grp": np.int64, "n": np.int32, "at": np.int32, "apart": np.int64}


def _postings(shards: int) -> Callable[[Batches], Batches]:
    """Prefix shingles of all groups, packed by shard: one row per shard and run of groups."""
    def emit(batches: Batches) -> Batches:
        held, total = [], 0

        def flush() -> Batches:
            lengths = np.array([len(x[0]) for x in held])
            shingle = np.concatenate([x[0] for x in held])
            per_group = np.repeat(np.array([x[1:] for x in held], np.int64), lengths, axis=0)
            at = np.arange(len(shingle)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            spread = (shingle * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            shard = (spread * np.uint64(shards)) >> np.uint64(32)
            order = np.argsort(shard, kind="stable")
            columns = dict(zip(_POSTING, (shingle, per_group[:, 0], per_group[:, 1], at,
                                          per_group[:, 2] - per_group[:, 0])))
            columns = {k: v[order].astype(_POSTING[k]) for k, v in columns.items()}
            ends = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full.astype(np.int32))]
                + [pa.array([planes(v[ends[i]:ends[i + 1]]) for i in full], pa.binary()) for v in columns.values()],
                ["shard", *columns])

        for batch in batches:
            for prefix, *about in zip(batch.column(0), *(batch.column(i).to_pylist() for i in (1, 2, 3))):
                held.append((np.frombuffer(prefix.as_buffer(), np.uint64), *about))
                total += len(held[-1][0])
                if total >= _RUN:
                    yield from flush()
                    held, total = [], 0
        if total:
            yield from flush()
    return emit


def _candidates(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs of groups in different components that share a prefix shingle and may be similar enough."""
    def match(shard: pa.Table) -> pa.Table:
        shingle, group, n, at, apart = (
            np.concatenate([from_planes(x.as_buffer(), kind) for x in shard.column(name)])
            for name, kind in _POSTING.items())
        label = group + apart
        order = np.lexsort((label, shingle))
        shingle, group, n, at, label = (x[order] for x in (shingle, group, n, at, label))
        known, group = np.unique(group, return_inverse=True)
        new_shingle = np.concatenate(([True], shingle[1:] != shingle[:-1]))
        new_label = new_shingle | np.concatenate(([True], label[1:] != label[:-1]))

        def ends(starts: np.ndarray) -> np.ndarray:
            starts = np.flatnonzero(starts)
            return np.repeat(np.append(starts[1:], len(shingle)), np.diff(np.append(starts, len(shingle))))

        first, counts = ends(new_label), ends(new_shingle) - ends(new_label)
        done, found = np.cumsum(counts), np.empty(0, np.int64)
        start = 0
        while start < len(counts):
            base = done[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(done, base + _PAIRS, "right")))
            here = counts[start:stop]
            left = np.repeat(np.arange(start, stop), here)
            right = np.arange(len(left)) - np.repeat(np.cumsum(here) - here, here) + np.repeat(first[start:stop], here)
            most = 1 + np.minimum(n[left] - at[left], n[right] - at[right]) - 1
            enough = most * (100 + percent) >= percent * (n[left].astype(np.int64) + n[right])
            left, right = group[left[enough]], group[right[enough]]
            pair = np.minimum(left, right) * len(known) + np.maximum(left, right)
            found = np.unique(np.concatenate((found, pair)))
            start = stop
        return pa.table({"a": known[found // len(known)], "b": known[found % len(known)]})
    return match


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component``, the smallest id reachable by links.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least ``similar_percent`` / 100. Texts are lower-cased in A-Z and
    split at white space. A text of fewer words is one shingle; null, empty and
    blank texts have no shingles and link with nothing. Rows with a null id
    keep a null component. Rows that repeat an id count as one document, linked
    wherever one of its texts is. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    common = common_shingles(texts.select("text"), shingle_words)
    hashed = saved(texts.mapInArrow(
        lean(_prefixes(shingle_words, similar_percent, common)),
        "id long, n long, set_key binary, heads array<long>, prefix binary, prefix_key binary"))
    linked = hashed.where("n > 0 and id is not null")
    sets = saved(linked.groupBy("set_key", "n", "prefix_key").agg(F.min("id").alias("class"))
                 .select("set_key", "n", "prefix_key", "class"))

    heads = saved(rows_with(linked, "id", sets.select("class"))
                  .select(F.col("id").alias("b"), F.explode("heads").alias("shingle")))
    pairs = (heads.join(heads.groupBy("shingle").agg(F.min("b").alias("a")), "shingle")
             .where("a < b").select("a", "b").distinct())
    links = saved(verified(texts, pairs, shingle_words, similar_percent))
    near = components(links)

    members = saved(sets.join(near, sets["class"] == near.node, "left")
                    .select("n", "prefix_key", "class", F.coalesce("component", "class").alias("label")))
    groups = saved(members.groupBy("n", "prefix_key")
                   .agg(F.min("class").alias("grp"), F.min("label").alias("label"), F.max("label").alias("last")))
    # A group whose members lie in several components gets a label of its own, so that it is compared with all.
    mixed = F.when(F.col("label") == F.col("last"), F.col("label")).otherwise(-1 - F.col("grp"))
    total = groups.agg(F.sum("n")).first()[0] or 0
    shards = 1 + int(total * (100 - similar_percent) / 100) // (_RUN // 2)
    prefixes = linked.select("id", "prefix", F.col("prefix_key").alias("own_key"))
    candidates = (groups.join(prefixes, (groups.grp == prefixes.id) & (groups.prefix_key == prefixes.own_key))
                  .select("prefix", "grp", "n", mixed.alias("label"))
                  .mapInArrow(lean(_postings(shards)), "shard int, shingle binary, grp binary, n binary, at binary, apart binary")
                  .groupBy("shard").applyInArrow(lean(_candidates(similar_percent)), "a long, b long")
                  .union(groups.where("label <> last").select("grp", "grp")).distinct())
    named = members.join(groups.select("n", "prefix_key", "grp"), ["n", "prefix_key"]).select("grp", "class", "label")
    named = saved(named)
    left = named.select(F.col("grp").alias("a"), F.col("class").alias("left"), F.col("label").alias("left_label"))
    right = named.select(F.col("grp").alias("b"), F.col("class").alias("right"), F.col("label").alias("right_label"))
    rest = (candidates.join(left, "a").join(right, "b").where("left_label <> right_label")
            .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct())
    found = verified(texts, rest, shingle_words, similar_percent)
    final = components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found))

    classes = (sets.join(final, sets["class"] == final.node, "left")
               .select("set_key", F.coalesce("component", "class").alias("component")))
    own = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return (hashed.select("id", "n", "set_key").join(classes, "set_key", "left")
            .select("id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), own).alias("component")))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicates(documents).withColumnsRenamed({"id": "doc_id", "component": "component_id"})
