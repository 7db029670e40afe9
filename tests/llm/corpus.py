"""Small made-up texts with the cases that corpora have: copies, near copies, shared passages, and odd rows."""

from __future__ import annotations

import random
import re

WORDS = [a + b for a in ("ba", "do", "Ki", "lu", "mé", "ra") for b in ("n", "st", "Ver", "lo", "ß")]
SCHEMA = "doc_id long, text string, id string, n long, label int"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(count: int = 60, seed: int = 5) -> list[tuple]:
    random.seed(seed)
    prose = lambda n: " ".join(random.choice(WORDS) + random.choice(["", "", ".", ",\n"]) for _ in range(n))
    passage, texts = prose(60), []
    for i in range(count):
        text = prose(random.choice([1, 3, 5, 40, 200]))
        if i % 5 == 1:
            text = texts[-1]
        elif i % 5 == 2 and len(texts[-1].split()) > 30:
            text = texts[-1].replace(" ", "  ", 1) + " " + random.choice(WORDS)
        elif i % 5 == 3:
            text += " " + passage
        texts.append(text)
    texts += ["", None, " \n\t ", prose(6000), "one", "One", "\0 \0", passage]
    # Columns whose names operators use themselves must not disturb them.
    return [(i, text, "x", 1, None) for i, text in enumerate(texts)]


def frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)


def with_odd_rows(rows: list[tuple]) -> list[tuple]:
    """A row twice, and two rows without an id."""
    return [*rows, rows[3], (None, rows[3][1], None, None, None), (None, None, None, None, None)]
