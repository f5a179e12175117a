"""Licences that documents state, recognised sentence by sentence.

A text is split into pieces, which are normalised and looked up among the pieces of known
licence sentences, split in the same way. What remains of a document is a short sequence of
sentence identifiers, and a licence is an ordered rule over them: three clauses in a row are one licence, the first two alone are
another. Rules are tried from the most to the least specific, and each consumes the
identifiers it explains. All of it runs in Spark's own functions, within each row.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def free_software(name: str, version: str) -> list[str]:
    """The ways in which the GNU licences' notice is written."""
    return [f"This {work} is free software{first} you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation{second} either version {version} of the License, or (at your "
            "option) any later version" for work in ("program", "library") for first in ";:" for second in ";,"]


# Known licence sentences, by identifier. A blank line stands where a notice starts a new paragraph.
SENTENCES = {
    "apache-named": ["Licensed under the Apache License, Version 2.0",
                     "This work is licensed under the Apache License, Version 2.0"],
    "apache-grant": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
                     "file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                    "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
                    "You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0",
                    "You may obtain a copy of the License at\n\nhttps://www.apache.org/licenses/LICENSE-2.0"],
    "apache-terms": ["See the License for the specific language governing permissions and limitations under "
                     "the License"],
    "mit-named": ["Released under the MIT License", "Licensed under the MIT License",
                  "This project is licensed under the MIT License", "The MIT License", "MIT License"],
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this '
                  'software and associated documentation files (the "Software"), to deal in the Software '
                  "without restriction, including without limitation the rights to use, copy, modify, merge, "
                  "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
                  "to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                  "without fee is hereby granted, provided that the above copyright notice and this permission "
                  "notice appear in all copies"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are "
                  "permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of "
                   "conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of "
                   "conditions and the following disclaimer in the documentation and/or other materials "
                   "provided with the distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to "
                  "endorse or promote products derived from this software without specific prior written "
                  "permission"],
    "gpl3-named": ["This work is licensed under the GNU General Public License, version 3",
                   "Licensed under the GNU General Public License, version 3"],
    "gpl3-grant": ["This program is free software: you can redistribute it and/or modify it under the terms of "
                   "the GNU General Public License as published by the Free Software Foundation, either version "
                   "3 of the License, or (at your option) any later version",
                   "This program is free software: you can redistribute it and/or modify it under the terms of "
                   "the GNU General Public License as published by the Free Software Foundation; either version "
                   "3 of the License, or (at your option) any later version"],
    "gpl2-grant": ["This program is free software; you can redistribute it and/or modify it under the terms of "
                   "the GNU General Public License as published by the Free Software Foundation; either version "
                   "2 of the License, or (at your option) any later version",
                   "This program is free software: you can redistribute it and/or modify it under the terms of "
                   "the GNU General Public License as published by the Free Software Foundation, either version "
                   "2 of the License, or (at your option) any later version"],
    "gpl-copy": ["You should have received a copy of the GNU General Public License along with this program"],
    "mpl2-grant": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                 "License",
                 "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International "
                 "License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                 "License",
                 "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International "
                 "License"],
    "cc-by": ["Licensed under CC BY 4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License",
              "This work is licensed under the Creative Commons Attribution 4.0 International License"],
    "gpl2-only": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License version 2 as published by the Free Software Foundation",
                  "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation; version 2 of the License"],
    "lgpl21-grant": free_software("Lesser General Public License", "2.1"),
    "lgpl3-grant": free_software("Lesser General Public License", "3"),
    "agpl3-grant": free_software("Affero General Public License", "3"),
    "epl2-grant": [f"This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   f"License {version} which is available at {address}" for version in ("2.0", "v2.0", "v. 2.0")
                   for address in ("http://www.eclipse.org/legal/epl-2.0", "https://www.eclipse.org/legal/epl-2.0")],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc0-named": ["Licensed under CC0 1.0", "This work is licensed under CC0 1.0",
                  "This work is licensed under the Creative Commons CC0 1.0 Universal License"],
    "cc0-waiver": ["To the extent possible under law, the author has waived all copyright and related or neighboring "
                   "rights to this work"],
    "reserved": ["All rights reserved"],
}
# Licence and the sentences that state it, in order; a rule is tried before those that it contains.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-grant", "apache-copy", "apache-terms"]),
    ("Apache-2.0", ["apache-grant", "apache-copy"]),
    ("Apache-2.0", ["apache-grant"]),
    ("Apache-2.0", ["apache-named"]),
    ("MIT", ["mit-named", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-named"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0-or-later", ["gpl3-grant", "gpl-copy"]),
    ("GPL-3.0-or-later", ["gpl3-grant"]),
    ("GPL-2.0-or-later", ["gpl2-grant", "gpl-copy"]),
    ("GPL-2.0-or-later", ["gpl2-grant"]),
    ("GPL-3.0-only", ["gpl3-named"]),
    ("MPL-2.0", ["mpl2-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("LGPL-2.1-or-later", ["lgpl21-grant"]),
    ("LGPL-3.0-or-later", ["lgpl3-grant"]),
    ("AGPL-3.0-or-later", ["agpl3-grant"]),
    ("EPL-2.0", ["epl2-grant"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-named"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("All-Rights-Reserved", ["reserved"]),
]
# Licences that a line like "SPDX-License-Identifier: MIT" may name, beside those of the rules.
TAGGED = [*dict.fromkeys(name for name, _ in RULES if name != "All-Rights-Reserved"),
          "AGPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "BSL-1.0", "Zlib"]
for tag in TAGGED:
    sentence = f"tag-{tag.lower().replace('.', '-')}"
    SENTENCES[sentence] = [f"SPDX-License-Identifier: {tag}"]
    RULES.append((tag, [sentence]))
# Sentences that vary, by an owner's name above all, and how the known sentences have them.
GAP = r"[^\p{L}\p{N}]+"
VARIANTS = [(rf"(?is)neither{GAP}the{GAP}names?{GAP}of\b.{{1,300}}?\bnor{GAP}the{GAP}names{GAP}of{GAP}(?:its|any|their){GAP}contributors",
           "Neither the name of the copyright holder nor the names of its contributors"),
          (rf"(?is)to{GAP}the{GAP}extent{GAP}possible{GAP}under{GAP}law\b.{{1,300}}?\bha(?:s|ve){GAP}waived",
           "To the extent possible under law, the author has waived"),
          # Several licences on one line get a line each.
          (r"(?i)(SPDX-License-Identifier:)[ (]*([\w.+-]+) +(?:or|and) +([\w.+-]+)", "$1 $2\n$1 $3")]
# Each known sentence has one of these, so texts without any need no closer look.
MARKS = "(?i)licen[sc]e|copyright|permission|redistribut|rights reserved|public domain"
STOP = r"[.!?:;]+\s+|[.!?:;]+$"
# A line without words, as between the paragraphs of a comment, ends a sentence too.
SENTENCE_END = STOP + r"|\n[^\p{L}\p{N}]*\n"
LINE_END = STOP + r"|\s*\n\s*"


def normal(sentence: Column) -> Column:
    """Lower-case words and numbers with one space between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_pieces() -> tuple[dict[str, str], dict[str, str]]:
    """The identifier of each normalised piece, and the sentence that a sequence of pieces makes.

    A piece that is a whole sentence bears its identifier. Longer sequences come first.
    """
    split = [(name, [words for piece in re.split(LINE_END, text)
                     if (words := re.sub(r"[\W_]+", " ", piece.lower()).strip())])
             for name, texts in SENTENCES.items() for text in texts]
    split.sort(key=lambda sentence: len(sentence[1]))
    pieces, sequences = {}, {}
    for name, parts in split:
        for part in parts:
            pieces.setdefault(part, name if len(parts) == 1 else f"part {len(pieces)}")
        if len(parts) > 1:
            sequences["".join(f"<{pieces[part]}>" for part in parts)] = f"<{name}>"
    return pieces, dict(reversed(sequences.items()))


def sentence_ids(text: Column, known: Column, sequences: dict[str, str], end: str) -> Column:
    """The identifiers of the known sentences in ``text``, in order."""
    pieces = F.filter(F.transform(F.split(text, end), normal), lambda p: p != "")
    found = F.transform(pieces, lambda p: F.concat(F.lit("<"), F.coalesce(F.try_element_at(known, p), F.lit("")),
                                                   F.lit(">")))
    sequence = F.array_join(found, "")
    for parts, name in sequences.items():
        sequence = F.replace(sequence, F.lit(parts), F.lit(name))
    return F.regexp_extract_all(sequence, F.lit("<([a-z0-9-]+)>"), F.lit(1))


def match_rules(ids: Column) -> Column:
    """``licenses`` and the identifiers that no rule explains, as ``rest``."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in ids)).alias("ids"))
                      for name, ids in RULES])
    sequence = F.concat(F.lit(""), *[F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))),
                                                  "")])
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("licenses"))

    def apply(so_far: Column, rule: Column) -> Column:
        left = F.struct(F.replace(so_far["rest"], rule["ids"], F.lit("|")).alias("rest"),
                        F.array_union(so_far["licenses"], F.array(rule["name"])).alias("licenses"))
        return F.when(F.contains(so_far["rest"], rule["ids"]), left).otherwise(so_far)

    return F.aggregate(rules, start, apply)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences`` for each row of ``docs``.

    ``licenses`` names each stated licence once, in the order of ``RULES``, and ``sentences``
    lists the known sentences in the order of the text. Sentences may be wrapped over
    lines, or each stand on a line without a full stop; the reading that recognises more of
    them counts. Both lists are empty for a null or empty text. Repeated rows stay repeated;
    columns besides ``doc_id`` and ``text`` are ignored.
    """
    pieces, sequences = known_pieces()
    known = F.map_from_arrays(F.array(*map(F.lit, pieces)), F.array(*map(F.lit, pieces.values())))
    text = F.col("text")
    for pattern, sentence in VARIANTS:
        text = F.regexp_replace(text, pattern, sentence)
    wrapped, by_line = (sentence_ids(text, known, sequences, end) for end in (SENTENCE_END, LINE_END))
    ids = F.when(F.col("text").rlike(MARKS),
                 F.when(F.size(wrapped) > F.size(by_line), wrapped).otherwise(by_line))
    return (docs.select("doc_id", F.coalesce(ids, F.array().cast("array<string>")).alias("sentences"))
            .select("doc_id", F.when(F.size("sentences") > 0, match_rules(F.col("sentences"))["licenses"])
                    .otherwise(F.array().cast("array<string>")).alias("licenses"), "sentences"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences stated in each of the ``documents`` in ``root``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
