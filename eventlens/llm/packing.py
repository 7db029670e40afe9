"""Packing of tokenised documents into training sequences of several context sizes.

Documents are routed by length to a tier: the smallest context size that holds
them. The largest piece left opens a window of its tier, whole shorter pieces
fill the gap, and the last of it takes the start of a piece that is cut there.
Windows are thus exactly full. They are numbered by falling size in step groups
of equal token counts. Every task packs the documents it reads, so nothing is
shuffled, and all but one window per run of documents have no padding.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.memory import lean
from eventlens.llm.textbytes import slices
from eventlens.session import table_path

CONTEXT_SIZES = (256, 512, 1024, 2048)
END_ID = 1
# Windows of the largest size whose tokens make one step group.
STEP_WINDOWS = 64

_RUN_BYTES = 1 << 21
_CACHED_PIECES = 1 << 18


# How byte-level vocabularies part a text before they merge bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabulary files write for bytes: printable ones themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


def word_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function that encodes short stretches as the tokenizer of this file does, but several times faster.

    Its merges must be numbered in the order in which they apply, as is usual;
    stretches that hold an added token are left to the tokenizer itself.
    """
    file = json.loads(vocabulary)
    # It takes much memory, and few texts need it.
    tokenizer = cache(lambda: Tokenizer.from_str(vocabulary))
    whole = lambda text: tokenizer().encode(text, add_special_tokens=False).ids
    added = [x["content"] for x in file["added_tokens"]]
    ids, letters = file["model"]["vocab"], _byte_letters()
    merged = [ids["".join(x.split(" ") if isinstance(x, str) else x)] for x in file["model"]["merges"]]
    if merged != sorted(merged):
        return whole
    ranks = {bytes(letters[c] for c in token): i for token, i in ids.items() if token not in added}
    fast = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: whole(text) if any(x in text for x in added) else fast(text)


class PieceTokenizer:
    """Token ids of many texts at once, each distinct stretch between spaces encoded once.

    The split pattern of byte-level vocabularies always parts a text before a
    space or newline that stands ahead of another character, so the stretches
    from one to the next can be encoded on their own. Texts with two white-space
    characters together are encoded whole.
    """

    def __init__(self, vocabulary: str):
        self._encode = word_encoder(vocabulary)
        self._clear()

    def _clear(self) -> None:
        # Ids of all stretches one after another, where each stretch ends, and the number of each stretch.
        self._ids, self._ends, self._places, self._firsts = array("I"), array("q", [0]), {}, {}

    @staticmethod
    def _alone(piece: str) -> bool:
        """Whether a stretch, without its leading space or with its leading newline, has no white space after that."""
        word = piece[1:] if piece[:1] == "\n" else piece
        return bool(word) and not word[0].isspace()

    def _add(self, ids: list[int]) -> int:
        self._ids.extend(ids)
        self._ends.append(len(self._ids))
        return len(self._ends) - 2

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end_id``, and the offset of each text in them (one more at the end)."""
        if len(self._ends) > _CACHED_PIECES:
            self._clear()
        places, firsts, pieces, counts = self._places, self._firsts, [], []
        end = self._add([end_id])
        for text in texts:
            first, *rest = text.replace("\n", " \n").split(" ")
            try:
                found = np.fromiter(map(places.__getitem__, rest), np.int64, len(rest))
            except KeyError:
                new = [x for x in set(rest) if x not in places]
                if all(map(self._alone, new)):
                    for x in new:
                        places[x] = self._add(self._encode(x if x[0] == "\n" else " " + x))
                    found = np.fromiter(map(places.__getitem__, rest), np.int64, len(rest))
                else:
                    first, found = "", np.array([self._add(self._encode(text))])
            if first and first not in firsts:
                firsts[first] = self._add(self._encode(first))
            pieces += ([firsts[first]], found, [end]) if first else (found, [end])
            counts.append(len(found) + (2 if first else 1))
        pieces = np.concatenate(pieces).astype(np.int64)
        ends = np.frombuffer(self._ends, np.int64)
        starts = ends[pieces]
        lengths = ends[pieces + 1] - starts
        done = np.cumsum(lengths)
        ids = np.frombuffer(self._ids, np.uint32)[np.repeat(starts - done + lengths, lengths) + np.arange(done[-1])]
        return ids, np.concatenate(([0], done[np.cumsum(counts) - 1]))


def pack(lengths: list[int], sizes: tuple[int, ...] = CONTEXT_SIZES) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows of the given sizes over documents of the given lengths.

    Each window is its size and its pieces: document, start and length. Every
    token lies in exactly one piece. Only the last window may be shorter than
    its size, and by then fewer tokens than the smallest size are left.
    """
    largest, windows = sizes[-1], []
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(largest + 1)]
    present = 0

    def put(length: int, piece: tuple[int, int]) -> None:
        nonlocal present
        waiting[length].append(piece)
        present |= 1 << length

    def take(length: int) -> tuple[int, int]:
        nonlocal present
        piece = waiting[length].pop()
        if not waiting[length]:
            present ^= 1 << length
        return piece

    left = 0
    for document, length in enumerate(lengths):
        whole = length - length % largest
        windows += [(largest, [(document, start, largest)]) for start in range(0, whole, largest)]
        if length > whole:
            put(length - whole, (document, whole))
            left += length - whole
    while left:
        longest = present.bit_length() - 1
        size = next((x for x in sizes if x >= longest), largest)
        while size > left and size > sizes[0]:
            size = sizes[sizes.index(size) - 1]
        gap, pieces = min(size, left), []
        left -= gap
        while gap:
            fitting = (present & ((2 << gap) - 1)).bit_length() - 1
            if fitting > 0:
                pieces.append((*take(fitting), fitting))
                gap -= fitting
            else:
                longer = present >> (gap + 1)
                length = gap + (longer & -longer).bit_length()
                document, start = take(length)
                pieces.append((document, start, gap))
                put(length - gap, (document, start + gap))
                gap = 0
        windows.append((size, pieces))
    return windows


def _packer(vocabulary, sizes: tuple[int, ...], end_id: int,
            step_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(vocabulary.value)
        sequence = step = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch.column(1), _RUN_BYTES):
                texts = batch.column(1).slice(part.first, part.last - part.first).to_pylist()
                ids, offsets = tokenizer.encode([x or "" for x in texts], end_id)
                lengths = np.diff(offsets)
                windows = sorted(pack(lengths.tolist(), sizes), key=lambda x: -x[0])
                rows, packed = [], 0
                for size, pieces in windows:
                    offset = 0
                    for document, start, length in pieces:
                        first = offsets[document] + start
                        rows.append((document, start, ids[first:first + length].tobytes(), lengths[document],
                                     sequence, offset, size, step + packed // step_tokens))
                        offset += length
                    packed += size
                    sequence += 1
                step += 1 + packed // step_tokens
                document, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.array(document) + part.first))]
                    + [pa.array(x, pa.binary() if i == 1 else pa.int64()) for i, x in enumerate(columns)],
                    ["id", "start", "ids", "doc_tokens", "sequence_id", "offset", "context_size", "step_group"])
    return emit


def pack_documents(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                   context_sizes: tuple[int, ...] = CONTEXT_SIZES, end_id: int = END_ID,
                   step_windows: int = STEP_WINDOWS) -> DataFrame:
    """Every piece of every document, with its place in a training sequence.

    Returns ``id``, ``start`` (ids of the document before the piece), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with the closing
    ``end_id``), ``sequence_id``, ``offset`` in the sequence, its
    ``context_size`` and ``step_group``. A null or empty text has the closing
    id alone. Each row is packed on its own, also where ids are null or
    repeated; other columns are ignored. ``tokenizer_file`` is read once, by
    the calling process.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        lean(_packer(vocabulary, context_sizes, end_id, step_windows * context_sizes[-1])),
        "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, context_size long, "
        "step_group long")


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 2,048 tokens, with a checksum of each piece."""
    packed = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context_size",
                         "step_group")
