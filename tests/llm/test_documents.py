"""Document operators against plain versions of the same rule, on small made-up texts."""

import math
import os
import random
import re
import weakref
from itertools import combinations, product
from zlib import crc32

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracewright.llm import (decontamination, languages, licenses, pieces, simhash, substrings,
                             token_counts, toxicity)


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def sentence(rng, words=12, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words)).capitalize() + "."


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(sentence(rng) for _ in range(8)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, t.replace(t.split()[i], "changed", 1)) for i, t in enumerate(base)]
    rows += [(200, "ÄB c"), (201, "Äb C"), (202, ""), (203, None)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(texts(spark, rows)).collect()}
    assert found == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert component[201] == 200 and component[203] == 202


def test_an_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(texts(spark, [(1, "a")]), max_bits=3).collect()


def test_contamination_matches_a_search_for_every_window(spark):
    rng = random.Random(2)
    items = [("a", sentence(rng, 14)), ("b", sentence(rng, 10)), ("short", "Two-words"), ("long", sentence(rng, 30))]
    docs = [(0, sentence(rng, 40)), (1, f"{sentence(rng)} {items[0][1]} {sentence(rng)} {items[0][1]}"),
            (2, " ".join(items[1][1].split()[:9])), (3, "x, two; WORDS y"),
            (4, sentence(rng) + items[3][1][20:150].upper()), (5, None)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = {}
    for i, text in docs:
        words, hit, named = split(text), set(), set()
        for item, content in items:
            content = split(content)
            size = min(10, len(content))
            windows = [content[k:k + size] for k in range(len(content) - size + 1)]
            for at in range(len(words) - size + 1):
                if words[at:at + size] in windows:
                    hit.update(range(at, at + size))
                    named.add(item)
        expected[i] = (len(words), len(hit), sorted(named), bool(hit))
    found = decontamination.contamination(texts(spark, docs), spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()} == expected
    assert expected[1][1] == 28 and expected[3][3] and not expected[2][3]


def test_repeated_passages_stay_in_their_first_document_only(spark):
    rng = random.Random(3)
    passage = " ".join(sentence(rng, 9) for _ in range(7))
    own = [" ".join(sentence(rng) for _ in range(3)) for _ in range(6)]
    docs = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]}\n{passage}\n{own[3]}"), (3, passage), (4, own[4]),
            (5, f"Yes. No. {own[5]}"), (6, "Yes. No.")]
    found = {r.doc_id: r.text for r in substrings.without_repeats(texts(spark, docs)).collect()}
    assert found == dict(docs) | {2: f"{own[2]}\n{own[3]}", 3: ""}


@pytest.mark.parametrize("passage, own", [
    ("春天来了，河边的柳树长出了新叶。孩子们在草地上放风筝！", ["我昨天买了一本书。", "他不喜欢喝咖啡。", "火车晚点了。", "明天会下雨。"]),
    ("春になると川沿いの桜が咲きます。子どもたちは公園で遊びます。", ["昨日は本を買いました。", "彼は魚が嫌いです。", "電車が遅れました。", "明日は雨です。"]),
    ("ฤดูใบไม้ผลิมาถึงแล้วต้นไม้ริมแม่น้ำแตกใบใหม่ เด็กๆเล่นว่าวอยู่บนสนามหญ้าหน้าโรงเรียน ",
     ["เมื่อวานฉันซื้อหนังสือ ", "เขาไม่ชอบกาแฟ ", "รถไฟมาสาย ", "พรุ่งนี้ฝนจะตก "]),
], ids=["Chinese", "Japanese", "Thai"])
def test_repeated_passages_without_spaces_between_words(spark, passage, own):
    docs = [(1, own[0] + passage + own[1]), (2, own[2] + passage + own[3]), (3, own[0] + own[3])]
    found = {r.doc_id: r.text for r in substrings.without_repeats(texts(spark, docs)).collect()}
    assert found == dict(docs) | {2: own[2] + own[3]}


def test_token_counts_match_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    rows = [(1, "Hello  world, it's 2024!\n\n  ok"), (2, "a<|endoftext|> b<|endoftext|>"), (3, None), (4, "naïve 漢字 🙂 x\x85y"),
            (5, "new letters \U00010940a࢏b"), (6, "tokenization " * 600)]
    tokenizer = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit)
             for r in token_counts.count_tokens(texts(spark, rows), path).collect()}
    for i, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 512)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)))


def all_paths(text, vocabulary):
    if not text:
        return [(0.0, ())]
    return [(vocabulary.pieces[text[:k]][0] + score, vocabulary.pieces[text[:k]][1] + ids)
            for k in range(1, len(text) + 1) if text[:k] in vocabulary.pieces
            for score, ids in all_paths(text[k:], vocabulary)]


@pytest.mark.parametrize("text", ["hello", "the cat", "a  b", "in in in", "x"])
def test_best_segmentations_match_all_segmentations(vocabulary, text):
    expected = sorted(all_paths(f" {text}", vocabulary), reverse=True)
    found = pieces.encode(text, pieces.Units([text], vocabulary), 5)
    assert [score for score, _ in found] == pytest.approx([score for score, _ in expected[:5]])
    assert len({tuple(ids) for _, ids in found}) == len(found)
    assert all((pytest.approx(score), tuple(ids)) in expected for score, ids in found)


@pytest.mark.parametrize("text, best", [("The quick house", ["▁The", "▁quick", "▁house"]), ("in the water", ["▁in", "▁the", "▁water"])])
def test_common_words_stay_whole(vocabulary, text, best):
    processor = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    _, ids = pieces.encode(text, pieces.Units([text], vocabulary), 2)[0]
    assert [processor.id_to_piece(int(i)) for i in ids] == best
    assert sum(math.exp(score) for score, _ in vocabulary.pieces.values()) == pytest.approx(1)


def test_token_ids_are_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    rng = random.Random(12)
    parts = ["a", "the", "Word", " ", "  ", "\n", "\t", "é", "漢字", "🙂", "▁", "Ａ", "\x00", "\x85", "\xa0", "<s>", "12", "!"]
    rows = [(None, None), (1, ""), (2, " "), (3, "a "), (4, "a "), (5, "word " * 9000)]
    rows += [(i, "".join(rng.choices(parts, k=rng.randint(1, 15)))) for i in range(10, 400)]
    found = pieces.token_ids(texts(spark, rows).withColumn("ids", F.lit("x")), path)
    processor = SentencePieceProcessor(model_file=path)
    key = lambda row: (row[0] is None, *map(str, row))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((i, processor.encode(t or "")) for i, t in rows), key=key)


def test_pieces_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    rows = [(1, " two  spaces "), (2, ""), (3, None), (4, "line\n\tend 漢字 🙂 ▁ é"), (5, "word " * 2000)]
    encoded = pieces.encode_texts(texts(spark, rows), path).selectExpr("doc_id", "segmentations[0].ids as ids")
    assert {r.doc_id: r.text for r in pieces.decode_texts(encoded, path).collect()} == dict(rows) | {3: ""}


def test_words_of_one_part_are_dropped_before_the_next(vocabulary, monkeypatch):
    held, most = weakref.WeakSet(), []

    class Units(pieces.Units):
        def __init__(self, *args):
            held.add(self)
            most.append(len(held))
            super().__init__(*args)

    monkeypatch.setattr(pieces, "Units", Units)
    texts = [f"text {i} of some words" for i in range(40)] + [None, ""]
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(42)], "text": texts})
    found = pa.Table.from_batches(pieces.encode_batch(batch, ["doc_id"], vocabulary, 2, 100)).to_pylist()
    assert len(most) > 5 and max(most) == 1
    whole = pa.Table.from_batches(pieces.encode_batch(batch, ["doc_id"], vocabulary, 2, 10_000)).to_pylist()
    assert found == whole and [r["doc_id"] for r in found] == [*range(42)]


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(4)
    letters = {"xx": "abcdefgh", "yy": "mnopqrst", "zz": "uvwxyzij"}
    known = [(lang, " ".join(sentence(rng, 15, of) for _ in range(5))) for lang, of in letters.items() for _ in range(20)]
    model = languages.learn_languages(spark.createDataFrame(known + [(None, "x"), ("xx", None)], "lang string, text string"))
    assert model.languages == ["xx", "yy", "zz"]
    mixed = " ".join(sentence(rng, 30, letters["xx"]) + " " + sentence(rng, 10, letters["zz"]) for _ in range(5))
    rows = [(1, sentence(rng, 20, letters["yy"])), (2, mixed), (3, "123 ½ ★"), (4, None)]
    found = {r.doc_id: r for r in languages.document_shares(texts(spark, rows), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["yy", "xx", "und", "und"]
    assert {x.lang: x.share for x in found[2].languages} == pytest.approx({"xx": 0.75, "zz": 0.25}, abs=0.05)
    assert found[3].score == 0 and found[1].score == 1


def test_toxic_documents_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = sentence(rng, 60).split()
        if i % 4 == 0:  # made-up insults: two common ones and a stem that only the labels reveal
            for word in ("idiot", "you", "scum", "grumpf" + rng.choice(["en", "er", "ig"])):
                words.insert(rng.randrange(60), word)
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = toxicity.toxicity(texts(spark, rows), labels).where("held_out").collect()
    assert 80 < len(found) < 160 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in found) / len(found) > 0.97


def test_license_rules_take_the_longest_sequence(spark):
    known = licenses.SENTENCES
    clauses = [known[c][0] for c in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    rows = [(1, ". ".join(clauses) + "."), (2, "Some text.\n" + ".\n".join(clauses[:3]) + ".\nMore."),
            (3, "No full stop here\nReleased under the MIT License\nAll rights reserved."),
            (4, "They licensed it. The MIT License is short."), (5, " ".join(clauses[1::-1])),
            (6, known["mit-grant"][0].replace(" ", "\n", 9) + "\n\n" + known["mit-notice"][0] + ".")]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(texts(spark, rows)).collect()}
    assert found == {1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: ["MIT", "All-Rights-Reserved"], 4: [], 5: [], 6: ["MIT"]}


NOTICES = {
    "Apache-2.0": """Copyright 2024 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

You should have received a copy of the GNU General Public License along
with this program; if not, write to the Free Software Foundation, Inc.,
51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "MIT": """MIT License

Copyright (c) 2024 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "ISC": """Copyright (c) 2024 The Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": """This work is licensed under the Creative Commons Attribution 4.0 International
License. To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/.""",
    "CC-BY-SA-4.0": """This work is licensed under the Creative Commons Attribution-ShareAlike 4.0
International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/.""",
    "CC-BY-NC-4.0": """This work is licensed under the Creative Commons Attribution-NonCommercial 4.0
International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-nc/4.0/.""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": """To the extent possible under law, Jane Q. Doe of Example Ltd. has waived all
copyright and related or neighboring rights to this work.""",
    "All-Rights-Reserved": "Copyright 2024 The Authors. All rights reserved.",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def test_the_notice_of_every_license_is_recognised(spark):
    assert set(NOTICES) == {name for name, ids in licenses.RULES if not ids[0].startswith("tag-")}
    rows = [(name, layout, "\n".join(mark + line for line in text.split("\n")))
            for name, text in NOTICES.items() for layout, mark in (("plain", ""), ("comment", "# "), ("block", " * "))]
    docs = spark.createDataFrame([(f"{name} {layout}", text) for name, layout, text in rows], "doc_id string, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert {i: r.licenses for i, r in found.items()} == {f"{name} {layout}": [name] for name, layout, _ in rows}
    assert found["Apache-2.0 plain"].sentences == ["apache-grant", "apache-copy", "apache-terms"]


def test_owners_names_and_license_tags(spark):
    bsd = NOTICES["BSD-3-Clause"]
    rows = [(1, bsd.replace("the copyright holder", "Example Inc.")), (2, bsd.replace("the copyright holder", "the U.S. Office\n   of Examples")),
            (3, "// SPDX-License-Identifier: GPL-2.0-only\nint main;"), (4, "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */"),
            (5, "# SPDX-License-Identifier: LGPL-2.1-or-later"), (6, "SPDX-License-Identifier: Unknown-1.0"), (7, "MIT\nZlib")]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(texts(spark, rows)).collect()}
    assert found == {1: ["BSD-3-Clause"], 2: ["BSD-3-Clause"], 3: ["GPL-2.0-only"], 4: ["Apache-2.0", "MIT"],
                     5: ["LGPL-2.1-or-later"], 6: [], 7: []}


def test_parts_of_a_license_sentence_count_only_together(spark):
    start = "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
    rows = [(1, start + "1.1. Version 2. 2.0."), (2, "This program is free software; take it. No licence."), (3, start + "2.0.")]
    found = {r.doc_id: (r.licenses, r.sentences) for r in licenses.scan_licenses(texts(spark, rows)).collect()}
    assert found == {1: ([], []), 2: ([], []), 3: (["MPL-2.0"], ["mpl2-grant"])}


def test_every_known_license_sentence_has_a_mark_and_a_rule():
    named = {i for _, ids in licenses.RULES for i in ids}
    assert all(re.search(licenses.MARKS, text) for texts_ in licenses.SENTENCES.values() for text in texts_)
    assert set(licenses.SENTENCES) - named <= {"apache-terms"}
    order = ["".join(f"<{i}>" for i in ids) for _, ids in licenses.RULES]
    assert not any(a in b for (i, a), (j, b) in product(enumerate(order), repeat=2) if i < j)


def test_few_labels_still_teach_toxicity(spark):
    # Made-up insults. Toxic labels lie in one part only of those that the steps of learning use.
    toxic = [i for i in range(2000) if crc32(str(i).encode()) % 5 == 1][:60]
    rows = [(i, "you idiot, you scum! shut up" if i in toxic else f"a calm note about {i} trees") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i in toxic)) for i, _ in rows] + [(toxic[0], 0)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity(texts(spark, rows), labels).collect()}
    assert min(found[i] for i, _ in rows if i in toxic) > 0.5 > max(found[i] for i, _ in rows if i not in toxic)
