"""A text-quality classifier: random-indexing word vectors, pooled per document, and a small neural network.

Words and runs of punctuation or digits are hashed into a fixed number of
rows. Every row has a sparse random index vector, and its word vector is the
sum of the index vectors that stand next to it anywhere in the corpus, scaled
to length one. A document is the mean of its word vectors, of their squares, and
of the products of words up to three apart, which tell repetition. A network with one hidden layer turns that into a score, whose
temperature is fitted on rows kept out of its training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.memory import lean
from eventlens.llm.textbytes import Slice, prefix_sums, slices, span_hashes
from eventlens.session import table_path

# Labelled rows that the network is fitted on, at most; the collected features take 524 bytes a row.
TRAINING_ROWS = 20_000
KEPT_FROM = 0.3

_ROWS, _SIZE, _BLOCKS, _NEAR = 1 << 15, 64, 16, 3
_RUN = 1 << 22
# Partial sums of one megabyte that one task adds up.
_SUMMED = 64

Batches = Iterator[pa.RecordBatch]

# Letters (with all bytes beyond ASCII), digits, and punctuation; white space is none of them.
_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
_KIND[[*range(9, 14), 32]] = 0


def _tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The hash row of each token of a slice, and the index of each text's first token (one more at the end)."""
    kind = _KIND[part.data]
    new = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=new[1:-1])
    new[part.offsets] = True
    edges = np.flatnonzero(new)
    word = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][word], edges[1:][word]
    hashes = span_hashes(prefix_sums(part.data), starts, ends)
    return (hashes >> np.uint64(64 - 15)).astype(np.int64), np.searchsorted(starts, part.offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Eight places in the vector for each row, and a sign for each, from a fixed seed."""
    random = np.random.default_rng(7)
    return random.integers(0, _SIZE, (8, _ROWS)), random.choice([-1.0, 1.0], (8, _ROWS))


def _sum_neighbours(batches: Batches) -> Batches:
    places, signs = _index_vectors()
    total, held = np.zeros(_ROWS * _SIZE), []

    def add() -> None:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        word, near = np.divmod(pairs, _ROWS)
        for place, sign in zip(places, signs):
            np.add(total, np.bincount(word * _SIZE + place[near], sign[near] * counts, len(total)), out=total)
        held.clear()

    for batch in batches:
        for part in slices(batch.column(0)):
            rows, texts = _tokens(part)
            inner = np.ones(max(0, len(rows) - 1), bool)
            inner[texts[1:-1][(texts[1:-1] > 0) & (texts[1:-1] < len(rows))] - 1] = False
            left, right = rows[:-1][inner], rows[1:][inner]
            held += left * _ROWS + right, right * _ROWS + left
            if sum(map(len, held)) >= _RUN:
                add()
    if held:
        add()
    for block, rows in enumerate(np.split(total, _BLOCKS)):
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([block], pa.int32()), "task": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "rows": [rows.tobytes()]})


def _sum_blocks(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.float64) for x in table.column("rows"))
    return pa.table({"block": table.column("block").slice(0, 1), "task": table.column("task").slice(0, 1),
                     "rows": [total.tobytes()]})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """One vector per hash row, from the neighbours of every token in one text column; 8 MB at any corpus size."""
    schema = "block int, task int, rows binary"
    blocks, tasks = texts.mapInArrow(lean(_sum_neighbours), schema), texts.rdd.getNumPartitions()
    while tasks > 1:
        blocks = (blocks.withColumn("task", (F.col("task") / _SUMMED).cast("int")).groupBy("block", "task")
                  .applyInArrow(lean(_sum_blocks), schema))
        tasks = -(-tasks // _SUMMED)
    out = np.zeros((_BLOCKS, _ROWS // _BLOCKS * _SIZE))
    for row in blocks.collect():
        out[row.block] = np.frombuffer(row.rows)
    out = out.reshape(_ROWS, _SIZE)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return (out / np.where(length > 0, length, 1)).astype(np.float32)


def _pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text, the mean of its word vectors, of their squares, and of the products of near ones; zeros without words."""
    out = np.zeros((len(column), 2 * _SIZE + _NEAR), np.float32)
    for part in slices(column):
        rows, texts = _tokens(part)
        for text, first, end in zip(range(part.first, part.last), texts[:-1].tolist(), texts[1:].tolist()):
            if first < end:
                found = vectors[rows[first:end]]
                out[text, :_SIZE] = np.ones(end - first, np.float32) @ found
                out[text, _SIZE:2 * _SIZE] = np.einsum("ij,ij->j", found, found)
                out[text, 2 * _SIZE:] = [np.vdot(found[apart:], found[:-apart]) for apart in range(1, _NEAR + 1)]
                out[text] /= end - first
    return out


class Network:
    """Two layers over standardised features, trained with Adam; ``temperature`` calibrates its probabilities."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40):
        random = np.random.default_rng(11)
        order = random.permutation(len(labels))
        features, labels = features[order].astype(np.float64), labels[order].astype(np.float64)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        features = (features - self.mean) / self.scale
        held = len(labels) // 5
        train, train_labels = features[held:], labels[held:]
        self.weights = [random.normal(0, features.shape[1] ** -0.5, (features.shape[1], hidden)), np.zeros(hidden),
                        random.normal(0, hidden ** -0.5, hidden), np.array(np.log((labels.mean() + 0.01)
                                                                                  / (1.01 - labels.mean())))]
        self.temperature = 1.0
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(train)), max(1, len(train) // 256)):
                step += 1
                x = train[rows]
                inner = np.tanh(x @ self.weights[0] + self.weights[1])
                error = (self._chance(inner @ self.weights[2] + self.weights[3]) - train_labels[rows]) / len(rows)
                back = np.outer(error, self.weights[2]) * (1 - inner ** 2)
                slopes = [x.T @ back + 1e-4 * self.weights[0], back.sum(axis=0),
                          inner.T @ error + 1e-4 * self.weights[2], error.sum()]
                for w, (first, second), slope in zip(self.weights, moments, slopes):
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope ** 2 - second)
                    w -= 0.003 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        if held:
            logits, truth = self._logits(features[:held]), labels[:held]
            losses = {t: np.logaddexp(0, np.where(truth > 0.5, -logits, logits) / t).mean()
                      for t in np.geomspace(0.25, 8, 60)}
            self.temperature = min(losses, key=losses.get)

    @staticmethod
    def _chance(logits: np.ndarray) -> np.ndarray:
        return 0.5 * (1 + np.tanh(logits / 2))

    def _logits(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        return self._chance(self._logits((features - self.mean) / self.scale) / self.temperature)


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality",
                  training_rows: int = TRAINING_ROWS, key_column: str | None = None) -> DataFrame:
    """Per row of ``documents``: ``id``, ``held_out`` and ``score``, the probability that its label is 1.

    With a ``key_column``, ``id`` is that column's value instead of the id.

    ``labels`` has ``id_column`` and ``label_column``. The network learns from
    labelled rows that ``held_out``, an expression over the id, doesn't hold
    out: from all of them, or from ``training_rows`` picked by a hash of the id.
    Word vectors come from all texts, without labels. Scores depend on nothing
    but the text; null, empty and blank texts get the score of a text without
    words. Null labels are ignored, an id with several labels has the smallest,
    and without any labels every score is 0.5. Null ids are held out.
    """
    context = documents.sparkSession.sparkContext
    held = F.coalesce(held_out, F.lit(True))
    rows = documents.select(F.col(id_column), F.col(text_column).alias("text")).select(
        F.col(id_column).cast("long").alias("id"), "text", held.alias("held_out"))
    known = (labels.where(~held & F.col(label_column).isNotNull())
             .groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(label_column).cast("double").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(training_rows))
    vectors = context.broadcast(word_vectors(rows.select("text")))

    def features(batches: Batches) -> Batches:
        for batch in batches:
            pooled = _pooled(batch.column(0), vectors.value)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in pooled], pa.binary()), batch.column(1)],
                                             ["features", "label"])

    sample = (rows.join(F.broadcast(known), "id").select("text", "label")
              .mapInArrow(lean(features), "features binary, label double").toPandas())
    network = None
    if len(sample):
        network = Network(np.stack([np.frombuffer(x, np.float32) for x in sample["features"]]),
                          sample["label"].to_numpy())

    def score(batches: Batches) -> Batches:
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            if network is not None:
                scores = network.predict(_pooled(batch.column(1), vectors.value))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(scores)],
                                             ["id", "held_out", "score"])

    if key_column is not None:
        rows = documents.select(F.col(key_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                                held.alias("held_out"))
    return rows.mapInArrow(lean(score), "id long, held_out boolean, score double")


def labelled_scores(spark: SparkSession, documents: DataFrame, tables_dir: str,
                    key_column: str | None = None) -> DataFrame:
    """Scores of ``documents`` from the quality labels, a fifth of which are held out."""
    return score_quality(documents, spark.read.parquet(table_path(tables_dir, "labels")),
                         F.crc32(F.col("doc_id").cast("string")) % 5 == 0, key_column=key_column)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, and whether each passes."""
    scored = labelled_scores(spark, spark.read.parquet(table_path(tables_dir, "documents")), tables_dir)
    return scored.withColumnRenamed("id", "doc_id").withColumn("predicted", (F.col("score") >= KEPT_FROM).cast("int"))
