"""Licence recognition by sentence rules.

A text is split at line ends and after punctuation, and runs of these pieces
are looked up, normalised, among the sentences that licences are known to
consist of. Where notices name their owner, any name will do. The identifiers found, in text order, are then matched against
ordered rules; each rule takes the sentences it explains, so that longer
licences come before those they contain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import table_path

# Names that notices use for a licence, and its SPDX identifier.
NAMES = {
    "mit license": "MIT", "isc license": "ISC", "apache license version 2 0": "Apache-2.0",
    "apache license 2 0": "Apache-2.0", "bsd license": "BSD", "bsd 2 clause license": "BSD-2-Clause",
    "bsd 3 clause license": "BSD-3-Clause", "gnu general public license version 2": "GPL-2.0",
    "gnu general public license version 3": "GPL-3.0", "gnu lesser general public license version 2 1": "LGPL-2.1",
    "gnu lesser general public license version 3": "LGPL-3.0",
    "gnu affero general public license version 3": "AGPL-3.0", "mozilla public license version 2 0": "MPL-2.0",
    "boost software license version 1 0": "BSL-1.0", "cc0 1 0": "CC0-1.0", "cc by 4 0": "CC-BY-4.0",
    "cc by sa 4 0": "CC-BY-SA-4.0", "cc by nc 4 0": "CC-BY-NC-4.0", "cc by nd 4 0": "CC-BY-ND-4.0",
    "cc by nc sa 4 0": "CC-BY-NC-SA-4.0", "cc by nc nd 4 0": "CC-BY-NC-ND-4.0",
}

_SUBJECTS = ("", "this work is ", "this file is ", "this code is ", "this software is ", "this project is ",
             "this program is ")
_VERBS = ("licensed under ", "released under ", "distributed under ", "available under ",
          "licensed under the terms of ", "distributed under the terms of ")

# Sentences of licence texts and notices, without punctuation and in lower case.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in "
    "an action of contract tort or otherwise arising from out of or in connection with the software or the use or "
    "other dealings in the software": "mit-liability",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-endorse",
    "licensed under the apache license version 2 0 the license": "apache-under",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-copy",
    "the name of the author may not be used to endorse or promote products derived from this software without specific "
    "prior written permission": "bsd-endorse",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-subject",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
SENTENCES |= {f"{subject}{verb}{article}{name}": f"under {licence}" for name, licence in NAMES.items()
              for subject in _SUBJECTS for verb in _VERBS for article in ("", "the ", "a ")}

# The first lines of licence texts.
SENTENCES |= {
    "mit license": "under MIT", "the mit license": "under MIT", "the mit license mit": "under MIT",
    "isc license": "under ISC", "bsd 2 clause license": "under BSD-2-Clause", "bsd 3 clause license": "under BSD-3-Clause",
    "apache license version 2 0 january 2004": "under Apache-2.0",
    "gnu general public license version 2 june 1991": "under GPL-2.0",
    "gnu general public license version 3 29 june 2007": "under GPL-3.0",
    "gnu lesser general public license version 2 1 february 1999": "under LGPL-2.1",
    "gnu lesser general public license version 3 29 june 2007": "under LGPL-3.0",
    "gnu affero general public license version 3 19 november 2007": "under AGPL-3.0",
    "mozilla public license version 2 0": "under MPL-2.0",
    "boost software license version 1 0 august 17th 2003": "under BSL-1.0",
}

# The notice of the GNU licences: "only" names one version, before or after the publisher.
_GNU = {"general": ("GPL", "2 3"), "lesser general": ("LGPL", "2.1 3"), "library general": ("LGPL", "2"),
        "affero general": ("AGPL", "3")}
for _name, (_short, _versions) in _GNU.items():
    for _version in _versions.split():
        _licence = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        for _what in ("program", "library", "software", "file"):
            _start = (f"this {_what} is free software you can redistribute it and or modify it under the terms of the gnu "
                      f"{_name} public license")
            _by, _number = "as published by the free software foundation", f"version {_version.replace('.', ' ')}"
            SENTENCES |= {
                f"{_start} {_by} either {_number} of the license or at your option any later version":
                    f"under {_licence}-or-later",
                f"{_start} {_by} {_number} of the license": f"under {_licence}-only",
                f"{_start} {_by} {_number}": f"under {_licence}-only",
                f"{_start} {_number} {_by}": f"under {_licence}-only",
                f"{_start} {_number} only {_by}": f"under {_licence}-only"}

LICENCES = sorted({*NAMES.values(), "LGPL-2.0", "Unlicense", *(
    x + end for x in [*NAMES.values(), "LGPL-2.0"] if "GPL" in x for end in ("-only", "-or-later"))})
# What may be added to a licence, and stands after WITH in its SPDX expression.
EXCEPTIONS = ("Autoconf-exception-3.0", "Bison-exception-2.2", "Classpath-exception-2.0", "GCC-exception-3.1",
              "Linux-syscall-note", "LLVM-exception", "OpenSSL-exception")
_OTHER = re.compile(r"[^a-z0-9]+")
SENTENCES |= {f"spdx license identifier {_OTHER.sub(' ', x.lower())}": f"under {x}" for x in LICENCES}
SENTENCES |= {f"spdx exception {_OTHER.sub(' ', x.lower())}": f"with {x}" for x in EXCEPTIONS}

# Sentence identifiers in text order, and the licence they stand for; the first rule that fits is used.
RULES = [
    (("mit-grant", "mit-notice", "mit-warranty", "mit-liability"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("isc-grant",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-under", "apache-comply", "apache-copy"), "Apache-2.0"),
    (("apache-under",), "Apache-2.0"),
    (("mpl-subject",), "MPL-2.0"),
    (("unlicense",), "Unlicense"),
    *(((f"under {x}", f"with {y}"), f"{x} WITH {y}") for x in LICENCES if "GPL" in x or "Apache" in x for y in EXCEPTIONS),
    *(((f"under {x}",), x) for x in LICENCES),
]

_TELLING = ("license", "licence", "licensed", "permission", "redistribut", "copyright", "public domain", "under cc")
_SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+|\n\s*\n")
# What known sentences begin with, up to any word.
_BEGINNINGS = {sentence[:space.start()] for sentence in SENTENCES for space in re.finditer(" ", sentence)}



def _named(before: str, name: str, after: str) -> tuple[re.Pattern, str]:
    """A pattern for any name of up to 200 characters between known words, and the text with the usual name."""
    words = [r"\W+".join(x.split()) for x in (before, after)]
    return re.compile(rf"\b{words[0]}\b.{{1,200}}?\b{words[1]}\b", re.I | re.S), f"{before} {name} {after}"


# Where sentences name the owner.
_OWNERS = [
    ("neither", *_named("neither the name of", "the copyright holder", "nor the names of its")),
    ("in no event", *_named("in no event shall", "the authors or copyright holders", "be liable for any claim")),
]
_SPDX = re.compile(r"(?i)(SPDX-License-Identifier:)[ \t(]*([\w.+-]+(?:[ \t()]+(?:AND|OR|WITH)[ \t()]+[\w.+-]+)+)[^\n]*")


def _spelled_out(expression: re.Match) -> str:
    """An SPDX expression as one line for each licence and exception in it."""
    first, *more = re.findall(r"[\w.+-]+", expression[2])
    return "\n".join([f"{expression[1]} {first}", *(
        f"{'SPDX exception:' if link.upper() == 'WITH' else expression[1]} {x}" for link, x in zip(more[::2], more[1::2]))])


def normalised(sentence: str) -> str:
    """Lower-case words and digits, single-spaced; comment signs, bullets and quotes vanish with the punctuation."""
    return _OTHER.sub(" ", sentence.lower()).strip()


def sentence_ids(text: str) -> tuple[list[str], int]:
    """Identifiers of the known sentences in text order, and how many others speak of licences.

    A known sentence may hold colons, semicolons and abbreviations, and may
    begin or end with a line where its neighbours have no full stop.
    """
    found, unknown, lower = [], set(), text.lower()
    if not any(word in lower for word in _TELLING):
        return found, 0
    for word, pattern, usual in _OWNERS:
        if word in lower:
            text = pattern.sub(usual, text)
    if "spdx" in lower:
        text = _SPDX.sub(_spelled_out, text)
    pieces = []
    for number, sentence in enumerate(_SENTENCE_END.split(text)):
        if any(word in sentence.lower() for word in _TELLING):
            unknown.add(number)
        pieces += [(number, words) for words in map(normalised, sentence.split("\n")) if words]
    at = 0
    while at < len(pieces):
        words, end, known = pieces[at][1], at + 1, None
        while True:
            if words in SENTENCES:
                known = end, SENTENCES[words]
            if words not in _BEGINNINGS or end == len(pieces):
                break
            words, end = f"{words} {pieces[end][1]}", end + 1
        if known:
            unknown.difference_update(number for number, _ in pieces[at:known[0]])
            found.append(known[1])
        at = known[0] if known else at + 1
    return found, len(unknown)


def licences_of(ids: list[str]) -> list[str]:
    """The licences that explain the identifiers, in text order; each identifier counts for one rule."""
    left, found = dict(enumerate(ids)), []
    for sequence, licence in RULES:
        while True:
            places, at = [], -1
            for wanted in sequence:
                at = next((i for i, x in left.items() if i > at and x == wanted), None)
                if at is None:
                    break
                places.append(at)
            if len(places) < len(sequence):
                break
            found.append((places[0], licence))
            for i in places:
                del left[i]
    return list(dict.fromkeys(licence for _, licence in sorted(found)))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scanned = [sentence_ids(text or "") for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([licences_of(ids) for ids, _ in scanned], pa.list_(pa.string())),
             pa.array([ids for ids, _ in scanned], pa.list_(pa.string())),
             pa.array([unknown for _, unknown in scanned], pa.int64())],
            ["id", "licenses", "sentences", "n_unknown"])


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``id``, its ``licenses``, the identifiers of its licence ``sentences``, and ``n_unknown``.

    ``n_unknown`` counts sentences that speak of licences but aren't known. Null
    and empty texts have none of either. Every input row gives one row, also
    where ids are null or repeated; other columns are ignored.
    """
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _scan, "id long, licenses array<string>, sentences array<string>, n_unknown long")


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    return scan_licenses(spark.read.parquet(table_path(tables_dir, "documents"))).withColumnRenamed("id", "doc_id")
