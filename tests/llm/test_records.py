"""Packing, archives, embeddings, surrogates and licences: exact round trips and direct comparisons."""

from __future__ import annotations

import gzip
import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from eventlens.llm import warc
from eventlens.llm.embedding_dedup import similar_embeddings
from eventlens.llm.licenses import LICENCES, RULES, licences_of, scan_licenses, sentence_ids
from eventlens.llm.packing import PieceTokenizer, pack, pack_documents
from eventlens.llm.surrogates import GIVEN_NAMES, find_entities, replace_entities, surrogate
from tests.llm.corpus import documents, frame, with_odd_rows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_pieces_give_back_every_token(spark):
    rows, tokenizer = documents(), Tokenizer.from_file(TOKENIZER)
    pieces = sorted(pack_documents(frame(spark, rows), TOKENIZER).collect(), key=lambda r: (r.id, r.start))
    for i, text, *_ in rows:
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces if r.id == i), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(filled.values()) <= 2048
    assert pack_documents(frame(spark, []), TOKENIZER).count() == 0
    assert pack_documents(frame(spark, with_odd_rows(rows)), TOKENIZER).where("id is null").count() >= 2


def test_windows_are_full_but_for_the_last():
    lengths = [1, 5000, 300, 2048, 17, 900, 256]
    windows = pack(lengths)
    assert all(sum(n for *_, n in pieces) == size for size, pieces in windows[:-1])
    assert sum(n for _, pieces in windows for *_, n in pieces) == sum(lengths)


def test_stretches_are_encoded_like_whole_texts():
    texts = ["a  b\n\nc \n d's it's\r\n", "", " ", "x ", "\n", "1,000 ²<|endoftext|> é中 \t y"]
    with open(TOKENIZER, encoding="utf-8") as file:
        vocabulary = file.read()
    ids, offsets = PieceTokenizer(vocabulary).encode(texts, 1)
    whole = Tokenizer.from_str(vocabulary)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[start:end].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]


def test_archives_round_trip_and_survive_damage(spark):
    pages = [(1, "u", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u\r\nX: y", ""), (4, "u", None), (5, "u", "WARC/1.1\r\n" * 9)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.record_id: r for r in warc.read_archives(spark, files).collect()}
    assert found["<urn:page:1>"].refers_to == "<urn:page:2>" and found["<urn:page:3>"].record_type == "revisit"
    assert bytes(found["<urn:page:5>"].payload).decode() == pages[4][2]
    assert warc.read_archives(spark, []).count() == 0
    # Damage made for the test: a flipped byte, a cut record, and noise between plain and compressed records.
    records = [warc.record("response", i, "u", b"text %d" % i * 9) for i in range(4)]
    data = bytearray(records[0] + records[1] + b"noise" + records[2][:-9] + records[3])
    data[len(records[0]) + 40] ^= 255
    parts = list(warc.salvage(bytes(data)))
    assert [h["warc-record-id"] for _, _, h, _ in parts if h] == ["<urn:page:0>", "<urn:page:3>"]
    assert [(a, b) for a, b, h, _ in parts if not h] == [(len(records[0]), len(data) - len(records[3]))]


def test_archives_in_one_gzip_member_give_all_records():
    records = [gzip.decompress(warc.record("response", i, "u", random.Random(i).randbytes(9000))) for i in range(9)]
    # Noise and damage made for the test.
    data = gzip.compress(b"".join(records[:5]) + b"noise" + b"".join(records[5:]))
    parts = list(warc.salvage(data))
    assert [h and h["warc-record-id"] for _, _, h, _ in parts] == [
        *(f"<urn:page:{i}>" for i in range(5)), None, *(f"<urn:page:{i}>" for i in range(5, 9))]
    assert parts[5] == (0, len(data), None, b"noise")
    parts = list(warc.salvage(data[:len(data) // 2] + warc.record("response", 9, "u", b"")))
    assert [h and h["warc-record-id"] for _, _, h, _ in parts] == [
        *(f"<urn:page:{i}>" for i in range(4)), None, "<urn:page:9>"]


def test_embedding_links_equal_all_cosines(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 24))
    vectors[100:180] = vectors[7] + 0.18 * random.normal(size=(80, 24))
    vectors[180:200] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [0.0] * 24), (302, [float("nan")] * 24), (303, [None] + [1.0] * 23), (304, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    found = {r.id: r for r in similar_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), band_vectors=64).collect()}
    assert [found[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i].component == found[int(np.flatnonzero(linked[i])[0])].component for i in range(300))
    assert all((found[i].n_links, found[i].component, found[i].kept) == (0, i, True) for i in range(300, 305))


def test_surrogates_are_distinct_consistent_and_of_the_same_kind(spark):
    # Invented people and numbers.
    texts = ["Mrs Anna Smith, +1 (212) 555-0101, wrote a@b.example from 10.1.2.3", "ANNA SMITH: +12125550101; 4111 1111 1111 1111",
             *(f"Mr Paul Jones{chr(97 + i)} has {i}@b.example" for i in range(26)), None, "", "No one here."]
    found = replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"k").collect()
    new = {r.doc_id: r.text for r in found}
    pairs = {}
    for i, text in enumerate(texts):
        for old, hidden in zip(find_entities(text or ""), find_entities(new[i] or "")):
            if not old.kind.startswith(("given", "surname")):
                assert old.kind == hidden.kind
                pairs.setdefault(old[2:], set()).add(hidden.value)
    assert all(len(x) == 1 for x in pairs.values()) and len({(k[0], *v) for k, v in pairs.items()}) == len(pairs)
    surnames = {new[i].split()[2] for i in range(2, 28)}
    assert len(surnames) == 26 and new[0].split()[2].strip(",").upper() == new[1].split()[1].strip(":")
    assert new[30] == texts[30] and new[28] is None
    assert surrogate(b"k", "card", "4111111111111111") != surrogate(b"other", "card", "4111111111111111")


def test_surrogates_stay_names_when_all_listed_names_are_in_use(spark):
    # Invented people: every listed name, some unlisted ones after titles, and more surnames than there are simple ones.
    people = [(script, gender, name, surname) for (script, gender), names in GIVEN_NAMES.items() for name in names
              for surname in [{"latin": "Smith", "cyrillic": "Петров", "greek": "Παππάς"}[script]]]
    people += [("latin", "f", f"Xan{chr(97 + i)}", f"Quill{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(26)]
    people += [("latin", "m", "Paul", f"Jon{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}") for i in range(3000)]
    title = {"f": {"latin": "Mrs", "cyrillic": "Госпожа", "greek": "Κυρία"},
             "m": {"latin": "Mr", "cyrillic": "Господин", "greek": "Κύριος"}}
    rows = [(i, f"{title[gender][script]} {given} {surname} came", 5) for i, (script, gender, given, surname) in enumerate(people)]
    found = replace_entities(spark.createDataFrame(rows, "doc_id long, text string, kinds int"), b"k").collect()
    hidden_given, hidden_surname = {}, {}
    for row in found:
        script, gender, given, surname = people[row.doc_id]
        _, new_given, new_surname, _ = row.text.split()
        assert set(new_given.split("-")) <= set(GIVEN_NAMES[script, gender]) and new_given != given
        hidden_given.setdefault((script, gender, given), set()).add(new_given)
        hidden_surname.setdefault(surname, set()).add(new_surname)
    for hidden in (hidden_given, hidden_surname):
        assert all(len(x) == 1 for x in hidden.values())
    assert len({(*k[:2], *v) for k, v in hidden_given.items()}) == len(hidden_given)
    assert len({x for v in hidden_surname.values() for x in v}) == len(hidden_surname)
    assert replace_entities(spark.createDataFrame([], "text string"), b"k").count() == 0


def test_long_addresses_are_replaced_whole():
    # An invented address in a very long text.
    text = "word " * 200_000 + "a" * 500 + ".b@c.example and " + "x" * 100_000 + "@d.example"
    assert [(x.kind, x.end - x.start) for x in find_entities(text)] == [("email", 512), ("email", 100_010)]


def test_all_personal_data_of_labelled_texts_is_found():
    # Invented people and numbers; what must be replaced stands in brackets.
    texts = ["[John] [F]. [Kentworth] met [Mary] [Ann] [Kentworth]. Then [Kentworth] left, and [Mary]’s car too.",
             "[Kevin] [Marlowe], [Priya] [Raman] and [José] [Belmonte] of Marlin University. The end.",
             "Dr. [Xaver] [Quill] called [212.555.0101], [212 555 0101], [(212) 555 0101] or [1-212-555-0101].",
             "[Pedro] de la [Fontana] wrote to Mrs [Oakhurst]. [Oakhurst]'s reply: see [Fontana].",
             "[Anna] [Smithson] The Daily News. In March Kevin said: 100 200 3000 and 1.212.555 are numbers."]
    for text in texts:
        parts = re.split(r"[\[\]]", text)
        plain = "".join(parts)
        assert [plain[x.start:x.end] for x in find_entities(plain)] == parts[1::2]


def test_licences_by_sentences(spark):
    notice = ("# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in "
              "compliance with the License.\n# You may obtain a copy of the License at\n#\n"
              "#     http://www.apache.org/licenses/LICENSE-2.0\n")
    assert licences_of(sentence_ids(notice)[0]) == ["Apache-2.0"]
    assert licences_of(["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]) == ["BSD-3-Clause"]
    assert licences_of(["bsd-grant", "bsd-source", "bsd-binary"]) == ["BSD-2-Clause"]
    rows = [(1, "no stop here\nReleased under the MIT License."), (2, None), (3, "A license of our own."), (None, "x")]
    found = {r.id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].licenses == ["MIT"] and found[2].licenses == [] and found[3].n_unknown == 1


def test_every_rule_knows_its_notice():
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without "
           "limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the "
           "Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following "
           "conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or "
           "substantial portions of the Software.\n\n")
    warranty = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED, INCLUDING BUT NOT "
                "LIMITED TO THE WARRANTIES OF MERCHANTABILITY,\nFITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
                "EVENT SHALL THE\nAUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER\nLIABILITY, WHETHER "
                "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,\nOUT OF OR IN CONNECTION WITH THE SOFTWARE OR "
                "THE USE OR OTHER DEALINGS IN THE\nSOFTWARE.\n")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
           "the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, "
           "this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the "
           "above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or "
           "other materials provided with the distribution.\n")
    endorse = ("\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or "
               "promote products derived from\n   this software without specific prior written permission.\n")
    apache = "Licensed under the Apache License, Version 2.0 (the \"License\");\n"
    gpl = (" * This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU General "
           "Public License as published by\n * the Free Software Foundation{} either version {} of the License, or\n * (at your "
           "option) any later version.\n *\n * This program is distributed in the hope that it will be useful.\n")
    notices = [
        (mit + warranty, "MIT", 4), (mit, "MIT", 2), (bsd + endorse, "BSD-3-Clause", 4), (bsd, "BSD-2-Clause", 3),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
         "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC", 1),
        (apache + "you may not use this file except in compliance with the License.\nYou may obtain a copy of the License "
         "at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n", "Apache-2.0", 3), (apache, "Apache-2.0", 1),
        (gpl.format(";", ";", 2), "GPL-2.0-or-later", 1), (gpl.format(":", ",", 3), "GPL-3.0-or-later", 1),
        ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL "
         "was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", "MPL-2.0", 1),
        ("This is free and unencumbered software released into the public domain.", "Unlicense", 1),
        *((f"// SPDX-License-Identifier: {x}\n#include <stdio.h>\n", x, 1) for x in LICENCES)]
    for notice, licence, sentences in notices:
        ids, unknown = sentence_ids("int a;\n" + notice)
        assert (licences_of(ids), len(ids), unknown) == ([licence], sentences, 0), notice
    assert {x for _, x, _ in notices} == {x for _, x in RULES if "WITH" not in x}


def test_notices_with_owners_versions_and_expressions(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n * Redistributions of source code must retain the above copyright notice, this list "
           "of conditions and the following disclaimer.\n * Redistributions in binary form must reproduce the above copyright "
           "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
           "with the distribution.\n * Neither the name of\n   Example Inc. nor the names of its contributors may be used to "
           "endorse or promote products derived from this software without specific prior written permission.\n")
    free = "/* This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}\n * {} */"
    by = "as published by the Free Software Foundation"
    cases = {
        bsd: ["BSD-3-Clause"],
        free.format("library", "Lesser General Public", f"License {by}; either\n * version 2.1 of the License, or (at your "
                    "option) any later version."): ["LGPL-2.1-or-later"],
        free.format("program", "General Public License", f"version 2 {by}."): ["GPL-2.0-only"],
        free.format("program", "General Public License", f"{by}; version 2 of the License."): ["GPL-2.0-only"],
        free.format("program", "Affero General Public License", f"{by}, either version 3 of the License, or (at your option) "
                    "any later version."): ["AGPL-3.0-or-later"],
        "                 Apache License\n           Version 2.0, January 2004\n\n1. Definitions.": ["Apache-2.0"],
        "MIT License\n\nCopyright (c) 2020 Example": ["MIT"],
        "# SPDX-License-Identifier: MIT OR Apache-2.0\nimport os": ["MIT", "Apache-2.0"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND MIT */": [
            "GPL-2.0-only WITH Linux-syscall-note", "MIT"],
        "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["Apache-2.0 WITH LLVM-exception"],
        "// SPDX-License-Identifier: LicenseRef-own or more": [],
        # A very long text, with its notice at the end.
        "word " * 400_000 + "\nneither " * 2000 + "\n\n" + bsd: ["BSD-3-Clause"],
    }
    rows = [(i, text, "x") for i, text in enumerate(cases)]
    found = {r.id: r.licenses for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, id string")).collect()}
    assert [found[i] for i in range(len(rows))] == list(cases.values())
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
