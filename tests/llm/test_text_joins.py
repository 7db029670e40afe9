"""Near duplicates, benchmark passages and repeated strings against direct comparisons of all texts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from eventlens.llm.decontamination import contamination
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.repeats import remove_repeats
from tests.llm.corpus import documents, frame, lowered, with_odd_rows


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rows = documents()
    sets = {i: shingles(text) for i, text, *_ in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.id: (r.n_shingles, r.component) for r in near_duplicates(frame(spark, rows)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 10


def test_benchmark_passages_equal_a_scan_of_all_windows(spark):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    rows = documents()
    items = [("a", " ".join(rows[-1][1].split()[5:30])), ("b", "ONE"), ("c", ""), (None, "one"), ("d", None),
             ("e", rows[0][1] + " never")]
    expected = {}
    for i, text, *_ in rows:
        own, hit, by = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            size = min(10, len(wanted))
            for start in range(len(wanted) - size + 1) if item and wanted else ():
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == wanted[start:start + size]:
                        hit |= set(range(at, at + size))
                        by.add(item)
        expected[i] = (len(own), len(hit), len(by), sorted(by), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r[0]: tuple(r[1:]) for r in contamination(frame(spark, rows), benchmark).collect()}
    assert found == expected
    assert 5 < sum(x[-1] for x in expected.values()) < len(rows)


@pytest.mark.parametrize("keep_first", [True, False])
def test_removed_bytes_equal_a_table_of_all_strings(spark, keep_first):
    rows = documents()
    places = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for at in range(len(data) - 199):
            places.setdefault(data[at:at + 200], []).append((i, at))
    cut = {i: set() for i, *_ in rows}
    for found in places.values():
        for i, at in found[1:] if keep_first else found if len(found) > 1 else ():
            cut[i] |= set(range(at, at + 200))
    for row in remove_repeats(frame(spark, rows), keep_first=keep_first).collect():
        data = (rows[row.id][1] or "").encode()
        assert bytes(row.kept) == bytes(b for at, b in enumerate(data) if at not in cut[row.id])
        assert row.n_removed == len(cut[row.id])
        assert row.n_spans == sum(at - 1 not in cut[row.id] for at in cut[row.id])
    assert sum(map(len, cut.values())) > 1000


def test_empty_tables_and_odd_rows(spark):
    empty, benchmark = frame(spark, []), spark.createDataFrame([("a", "one")], "item_id string, text string")
    odd = frame(spark, with_odd_rows(documents()))
    for run in (near_duplicates, remove_repeats, lambda x: contamination(x, benchmark)):
        assert run(empty).count() == 0
        found = Counter(r.id for r in run(odd).collect())
        assert found[None] == 2 and found[3] == 2 and found[4] == 1
