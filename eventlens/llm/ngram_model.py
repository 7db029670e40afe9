"""An interpolated modified Kneser-Ney n-gram model: counted in Spark, memory-mapped by the tasks that score texts.

Tasks count the n-grams of runs of documents and deal them out by a hash of their
contexts, the words before the last. Each share is merged by one task, which
writes a sorted array of contexts and, for each context in turn, the last words
of its n-grams in order with their counts. Words are numbered, and a context is
its word numbers side by side in 64 bits. That takes 12 bytes a context and 5
an n-gram: what smoothing needs is summed from the counts, and stored only for
contexts with many words. Scoring tasks map the arrays and look up batches of
n-grams in them; no process holds the model in its own memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.counts import PACKED, dealt_counts, packed_rows, write_counts, written
from eventlens.llm.files import Table, mapped, new_folder, write_file
from eventlens.llm.textbytes import dealt, from_squeezed, gathered, slices, spread, squeezed, word_hashes
from eventlens.session import store, table_path

ORDER = 3
_END = np.uint64(0x656E64)
# So many tokens are counted, or scored, at once.
_RUN = 1 << 21
_SCORED = 1 << 19
_HALF = np.uint64(32)
_WORD = np.uint64((1 << 32) - 1)
_GRAMS = {"before": np.uint64, "words": np.uint32, "counts": np.uint32}
_DEALT = "shard int, before binary, words binary, counts binary"
_MERGED = f"{_DEALT}, file string, stats array<long>"
_FILES = pa.schema([("shard", pa.int32()), *((x, pa.binary()) for x in _GRAMS), ("file", pa.string()),
                    ("stats", pa.list_(pa.int64()))])
# Contexts with more words than this have the sums of their counts stored.
_WIDE = 64
# The one-byte count of n-grams whose count stands in a table of its own.
_MANY = 255

Batches = Iterator[pa.RecordBatch]


def _runs(batches: Batches, size: int = _RUN) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, token hashes and row offsets of runs of whole texts; every text ends with the end token."""
    ids, held, lengths, total = [], [], [], 0
    for batch in batches:
        for part in slices(batch.column(1)):
            words, rows = word_hashes(part)
            held.append(np.insert(words, rows[1:], _END))
            lengths.append(np.diff(rows) + 1)
            ids.append(batch.slice(part.first, part.last - part.first))
            total += len(held[-1])
            if total >= size:
                yield ids, np.concatenate(held), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
                ids, held, lengths, total = [], [], [], 0
    if held:
        yield ids, np.concatenate(held), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))


def _count_words(shards: int) -> Callable[[Batches], Batches]:
    def count(batches: Batches) -> Batches:
        for _, words, _ in _runs(batches):
            keys, counts = np.unique(words, return_counts=True)
            yield packed_rows(dealt_counts(keys, counts, keys >> np.uint64(32), shards, 1 << 32))
    return count


def _numbers(words: np.ndarray, table: Table, types: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's word number, or ``types`` + 1 for unknown words, and how often training texts have it."""
    distinct, back = np.unique(words, return_inverse=True)
    rows, (counts,) = table.find(distinct)
    return np.where(rows < 0, types + 1, rows).astype(np.uint64)[back], counts[back]


def word_bits(order: int) -> int:
    """Bits of a word number, so that all words but the last of an n-gram fit 64 bits."""
    return min(32, 64 // max(1, order - 1))


def _contexts(numbers: np.ndarray, offsets: np.ndarray, order: int, types: int) -> np.ndarray:
    """The words before each token, the nearest lowest; before a text's first word stands the start mark, ``types``."""
    context = np.zeros(len(numbers), np.uint64)
    place = np.arange(len(numbers)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, order):
        before = np.concatenate((np.zeros(back, np.uint64), numbers[:-back]))[:len(numbers)]
        context |= np.where(place >= back, before, np.uint64(types)) << np.uint64(word_bits(order) * (back - 1))
    return context


def _nearest(context: np.ndarray, words: int, order: int) -> np.ndarray:
    """Contexts cut to their nearest ``words``."""
    return context & np.uint64((1 << word_bits(order) * words) - 1)


def _keys(context: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct contexts, and for each n-gram its context's row there and its last word, in one number."""
    contexts, row = np.unique(context, return_inverse=True)
    return contexts, row.astype(np.uint64) << _HALF | words.astype(np.uint64)


def _shard(context: np.ndarray, words: np.ndarray, level: int, shards: int) -> np.ndarray:
    """Where an n-gram is counted: with all others of its context, or single words anywhere."""
    return spread(context if level > 1 else words, shards)


def _dealt_grams(context: np.ndarray, words: np.ndarray, level: int, shards: int) -> pa.RecordBatch:
    contexts, keys = _keys(context, words)
    keys, counts = np.unique(keys, return_counts=True)
    context, words = contexts[keys >> _HALF], keys & _WORD
    return dealt({"before": context, "words": words.astype(np.uint32), "counts": counts.astype(np.uint32)},
                 _shard(context, words, level, shards), shards, squeezed)


def _count_grams(words: list[str], order: int, types: int, shards: int) -> Callable[[Batches], Batches]:
    def count(batches: Batches) -> Batches:
        table = Table(words, 1)
        for _, tokens, offsets in _runs(batches):
            numbers = _numbers(tokens, table, types)[0]
            yield _dealt_grams(_contexts(numbers, offsets, order, types), numbers, order, shards)
    return count


def _smoothing(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For runs of counts that begin at ``first``: their sums, and how many are 1, 2, and 3 or more."""
    return np.stack([np.add.reduceat(x.astype(np.uint64), first) for x in (
        counts, counts == 1, counts == 2, counts >= 3)])


def _write_grams(folder: str, level: int, order: int, shards: int) -> Callable[[pa.Table], pa.Table]:
    """Write one share of n-grams of ``level`` words, and deal out how many words precede each shorter n-gram."""
    def write(table: pa.Table) -> pa.Table:
        context, words, counts = gathered(table, _GRAMS, from_squeezed)
        contexts, keys = _keys(context, words)
        by_key = np.argsort(keys)
        keys = keys[by_key]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[first], np.add.reduceat(counts[by_key].astype(np.uint64), first)
        row = keys >> _HALF
        starts = np.searchsorted(row, np.arange(len(contexts) + 1, dtype=np.uint64))
        smoothing = _smoothing(counts, starts[:-1])
        wide, many = np.flatnonzero(np.diff(starts) > _WIDE), np.flatnonzero(counts >= _MANY)
        # Wide numbers come first, so that all are aligned in the mapped file.
        file = write_file(folder, f"grams{level}", contexts, smoothing[:, wide].copy(), counts[many],
                          *(x.astype(np.uint32) for x in (starts, wide, many, keys & _WORD)),
                          np.minimum(counts, _MANY).astype(np.uint8))
        out = pa.Table.from_pylist([{
            "shard": table.column("shard")[0].as_py(), "file": file,
            "stats": [int((counts == i).sum()) for i in (1, 2, 3, 4)] + smoothing.sum(axis=1).tolist()
            + [len(contexts), len(wide), len(many)]}], _FILES)
        if level > 1:
            shorter = _dealt_grams(_nearest(contexts[row], level - 2, order), keys & _WORD, level - 1, shards)
            out = pa.concat_tables([out, pa.Table.from_batches([shorter])], promote_options="default")
        return out
    return write


class _Share:
    """One mapped share of the n-grams of one length."""

    def __init__(self, file: str, contexts: int, wide: int, many: int):
        data, at = mapped(file, np.uint8), 0

        def take(count: int, kind: type) -> np.ndarray:
            nonlocal at
            at += count * np.dtype(kind).itemsize
            return data[at - count * np.dtype(kind).itemsize:at].view(kind)
        self._contexts, self._sums, self._large = (take(n, np.uint64) for n in (contexts, 4 * wide, many))
        self._starts, self._wide, self._many = (take(n, np.uint32) for n in (contexts + 1, wide, many))
        grams = int(self._starts[-1])
        self._words, self._counts = take(grams, np.uint32), take(grams, np.uint8)

    def _count(self, grams: np.ndarray) -> np.ndarray:
        counts = self._counts[grams].astype(np.uint64)
        many = np.flatnonzero(counts == _MANY)
        counts[many] = self._large[np.searchsorted(self._many, grams[many])]
        return counts

    def _smoothing(self, rows: np.ndarray) -> np.ndarray:
        """The sums of :func:`_smoothing` for contexts."""
        starts = self._starts[rows].astype(np.int64)
        lengths = self._starts[rows + 1] - starts
        out, wide = np.empty((4, len(rows)), np.uint64), lengths > _WIDE
        out[:, wide] = self._sums.reshape(4, -1)[:, np.searchsorted(self._wide, rows[wide])]
        starts, lengths = starts[~wide], lengths[~wide]
        if len(starts):
            first = np.cumsum(lengths) - lengths
            out[:, ~wide] = _smoothing(self._count(np.repeat(starts - first, lengths) + np.arange(lengths.sum())), first)
        return out

    def find(self, context: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Five rows: each n-gram's count, and its context's sum and numbers of counts of 1, 2, and 3 or more."""
        out = np.zeros((5, len(words)), np.uint64)
        row = np.minimum(np.searchsorted(self._contexts, context), len(self._contexts) - 1)
        known = np.flatnonzero(self._contexts[row] == context)
        rows, back = np.unique(row[known], return_inverse=True)
        out[1:, known] = self._smoothing(rows)[:, back]
        # A binary search of all words at once, each within its context.
        low, high = (self._starts[row[known] + i].astype(np.int64) for i in (0, 1))
        ends, open_ = high.copy(), np.arange(len(known))
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = self._words[middle] < words[known[open_]]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < high[open_]]
        found = np.flatnonzero(low < ends)
        found = found[self._words[low[found]] == words[known[found]]]
        out[0, known[found]] = self._count(low[found])
        return out


class _Grams:
    """The mapped n-grams of one length."""

    def __init__(self, parts: list[tuple], level: int, shards: int):
        self._level, self._shards = level, shards
        self._parts = [(shard, _Share(*about)) for shard, *about in parts]

    def find(self, context: np.ndarray, words: np.ndarray) -> np.ndarray:
        """What :meth:`_Share.find` returns, whichever shares the n-grams are in."""
        out = np.zeros((5, len(words)), np.uint64)
        shard = _shard(context, words, self._level, self._shards)
        order = np.argsort(shard, kind="stable")
        ends = np.searchsorted(shard[order], np.arange(self._shards + 1, dtype=np.uint64))
        for part, share in self._parts:
            at = order[ends[part]:ends[part + 1]]
            if len(at):
                out[:, at] = share.find(context[at], words[at])
        return out


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What is taken off counts of one, two, and three or more, from the numbers of n-grams seen 1 to 4 times."""
    if not min(n1, n2, n3, n4):
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    return [max(0.0, i - (i + 1) * y * b / a) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


class Model:
    """The files of a model and the few numbers that go with them; tasks open the files themselves."""

    def __init__(self, order: int, words: list[str], types: int, tokens: int, levels: list[dict], shards: int):
        self.order, self.words, self.types, self.tokens = order, words, types, tokens
        self.levels, self.shards = levels, shards

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """A function from token hashes and text offsets to each token's training count and log10 probability."""
        words = Table(self.words, 1)
        tables = [_Grams(x["parts"], level, self.shards) for level, x in enumerate(self.levels, 1)]

        def score(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            numbers, known = _numbers(tokens, words, self.types)
            contexts, keys = _keys(_contexts(numbers, offsets, self.order, self.types), numbers)
            keys, back = np.unique(keys, return_inverse=True)
            context, last = contexts[keys >> _HALF], keys & _WORD
            chance = np.full(len(keys), 1 / (self.types + 1))
            for level, (about, table) in enumerate(zip(self.levels, tables), 1):
                contexts, keys = _keys(_nearest(context, level - 1, self.order), last)
                keys, again = np.unique(keys, return_inverse=True)
                count, total, *seen = table.find(contexts[keys >> _HALF], keys & _WORD)
                off = np.array([0.0, *about["discounts"]])
                if level == 1:
                    total, *seen = (np.uint64(x) for x in about["all"])
                total = np.maximum(total, np.uint64(1)).astype(np.float64)
                kept = (count - off[np.minimum(count, np.uint64(3)).astype(np.int64)]) / total
                spread = sum(d * n for d, n in zip(off[1:], seen)) / total
                spread = np.broadcast_to(np.where(sum(seen) > 0, spread, 1.0), len(keys))
                chance = kept[again] + spread[again] * chance
            return known, np.log10(chance)[back]
        return score


def train(texts: DataFrame, order: int = ORDER) -> Model:
    """Count a model over all rows of ``texts``, whose second column is the text."""
    folder = new_folder(texts.sparkSession, "ngram-model")
    size = texts.agg(F.sum(F.octet_length(texts.columns[1]))).first()[0] or 0
    shards = 1 + size // (8 * _RUN)

    words = written(texts.mapInArrow(_count_words(shards), PACKED).groupBy("shard")
                  .applyInArrow(write_counts(folder), PACKED))
    types, tokens = (sum(x.stats[i] for x in words) for i in (0, 1))
    bits = word_bits(order)
    if types + 2 > 1 << bits:
        raise ValueError(f"{types} distinct words don't fit an n-gram model of order {order}: {bits} bits a word")
    word_files, levels = [x.file for x in words], []
    packed = texts.mapInArrow(_count_grams(word_files, order, types, shards), _DEALT)
    for level in range(order, 0, -1):
        packed = store(texts.sparkSession, "ngram-shares", packed.groupBy("shard").applyInArrow(
            _write_grams(folder, level, order, shards), _MERGED))
        parts = packed.where("file is not null").select("shard", "file", "stats").collect()
        stats = np.array([x.stats[:8] for x in parts] or [[0] * 8]).sum(axis=0).tolist()
        levels.insert(0, {"parts": [(x.shard, x.file, *x.stats[8:]) for x in parts],
                          "discounts": discounts(*stats[:4]), "all": stats[4:]})
        packed = packed.where("words is not null").select("shard", *_GRAMS)
    return Model(order, word_files, types, tokens, levels, shards)


def _score(model: Model) -> Callable[[Batches], Batches]:
    def emit(batches: Batches) -> Batches:
        score = model.scorer()
        for rows, tokens, offsets in _runs(batches, _SCORED):
            known, chance = score(tokens, offsets)
            base = np.log10((known + 1.0) / (model.tokens + model.types + 1))
            first = offsets[:-1]
            about = pa.Table.from_batches(rows).combine_chunks()
            yield from pa.table({
                "id": about.column(0), "held_out": about.column(2), "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat((known > 0).astype(np.int64), first),
                "train_tokens": np.full(len(first), model.tokens), "base_score": np.add.reduceat(base, first),
                "score": np.add.reduceat(chance, first)}).to_batches()
    return emit


def score_texts(documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                order: int = ORDER) -> DataFrame:
    """Train on the rows that aren't held out and score every row.

    Returns per row ``id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability with add-one unigram counts) and ``score`` (with the
    n-gram model). Words are split at white space, with A-Z taken as a-z. A
    null, empty or blank text is its end token alone. A row where ``held_out``
    is null, as for a null id, is held out. Repeated rows count as often as
    they stand there; other columns are ignored.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                            F.coalesce(held_out, F.lit(True)).alias("held_out"))
    model = train(rows.where("not held_out").select("id", "text"), order)
    return rows.mapInArrow(_score(model), "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                          "base_score double, score double")


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from six sevenths of them."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents, held_out).withColumnRenamed("id", "doc_id")
