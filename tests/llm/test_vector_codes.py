"""Vector codes against plain Lloyd rounds in Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from eventlens.llm.vector_codes import compress_vectors, nearest, reassign, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, codes int, n long"


def plain_rounds(rows: list[tuple], entries: int, parts: int = 4, rounds: int = 4) -> tuple[dict, list]:
    """Ids, codes and errors, with the codebooks, by comparing every part with every entry each time."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda x: (x[0] is None, x))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]
    best = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(book))
    for _ in range(rounds):
        codes = [[best(x, book)[1] for x, book in zip(cut(v), books)] for _, v in kept]
        for p in range(parts):
            for j in range(len(books[p])):
                mine = [cut(v)[p] for (_, v), c in zip(kept, codes) if c[p] == j]
                if mine:
                    books[p][j] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [[best(x, book) for x, book in zip(cut(v), books)] for _, v in kept]
    return sorted((str(i), [c for _, c in x], sum(d for d, _ in x)) for (i, _), x in zip(kept, found)), books


def vectors(count: int) -> list[tuple]:
    random.seed(3)
    # Coarse values make many ties.
    rows = [(i, [random.choice([-0.5, 0.0, 0.25, random.uniform(-1, 1)]) for _ in range(8)], i % 3 or None)
            for i in range(count)]
    odd = [(count, None, 1), (count + 1, [1.0, None] * 4, 1), (count + 2, [math.nan] + [0.0] * 7, 1),
           (count + 3, [math.inf] + [0.0] * 7, 1), (None, [0.5] * 8, None), (7, rows[7][1], 2), (7, [0.1] * 8, 2)]
    return [(*x, "x", 5, 6) for x in rows + odd]


@pytest.mark.parametrize("entries", [16, 500])
def test_codes_equal_plain_rounds(spark, entries):
    rows = vectors(300)
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=entries)
    expected, expected_books = plain_rounds(
        [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *x) for i, v, *x in rows], entries)
    found = with_label_errors(coded).collect()
    assert sorted((str(r.id), r.codes, r.error) for r in found) == expected
    assert books.tolist() == expected_books
    for label in (None, 1, 2):
        same = [r for r in found if r.label == label]
        assert {r.label_error for r in same} == {sum(r.error for r in same)}


def test_moved_entries_are_enough_to_compare():
    random = np.random.default_rng(1)
    parts, before = random.integers(-3, 3, (400, 2)), random.integers(-3, 3, (20, 2))
    codes, distances = nearest(parts, before)
    for count in (0, 1, 7, 20):
        after, moved = before.copy(), np.arange(20) < count
        after[moved] = random.integers(-3, 3, (count, 2))
        assert all((a == b).all() for a, b in zip(reassign(parts, codes, distances, after, moved), nearest(parts, after)))


def test_large_components_stay_exact_and_tables_may_be_empty(spark):
    large = [(i, [3000.0 * (i % 2), 1.0, -3000.0, i / 7], None, None, None, None) for i in range(9)]
    # Another length, and components beyond what exact distances allow.
    other = [(90, [1.0, 2.0], None, None, None, None), (91, [1e30, 0.0, 0.0, 0.0], None, None, None, None)]
    coded, _ = compress_vectors(spark.createDataFrame(large + other, SCHEMA), entries=2)
    floats = [(i, [float(np.float32(x)) for x in v]) for i, v, *_ in large]
    assert sorted((str(r.id), r.codes, r.error) for r in coded.collect()) == plain_rounds(floats, 2)[0]
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert with_label_errors(coded).count() == 0 and books.size == 0
