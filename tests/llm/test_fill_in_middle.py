"""Fill-in-middle forms against slicing of Python strings, and back to the texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm.fill_in_middle import RankIndex, fill_in_middle, restored
from tests.llm.corpus import documents, frame, with_odd_rows


def moved(key: int | None, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_forms_equal_sliced_strings_and_restore(spark):
    # Markers that are whole, cut short, or would arise where parts meet.
    marked = ["a <P> b", "<S", "<" * 9, "S>" * 9, "<M" * 30, "é", "𝄞" * 50, "a𝄞é\0ß漢" * 3000]
    rows = with_odd_rows([*documents(200), *((1000 + i, x, None, None, None) for i, x in enumerate(marked))])
    found = fill_in_middle(frame(spark, rows)).withColumn("back", restored(F.col("form"), F.col("output"))).collect()
    key = lambda row: tuple(map(str, row))
    expected = [(i, *moved(i, text or ""), text or "") for i, text, *_ in rows]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(frame(spark, [])).count() == 0


def test_every_offset_is_exact():
    random.seed(2)
    for text in ("", "a", "é", "漢" * 5000 + "a" * 5000, "".join(random.choices("aé漢𝄞", (90, 5, 4, 1), k=1_200_000))):
        ends = np.cumsum([0, *(len(x.encode()) for x in text)])
        index = RankIndex(np.frombuffer(text.encode(), np.uint8))
        assert (index.offsets(np.arange(len(ends))) == ends).all()
        assert len(index.lines[0]) < 20 + len(text) / 1000
