"""License notices: rank templates by how much they help to compress a block.

Words such as ``license`` or ``warranty`` mark where a notice may stand. The
block around such a word is compressed by itself and then with each template as
a raw zstandard dictionary; the more a template shortens it, the likelier the
block holds that notice. The best ones are confirmed by aligning their words
with the block's, which also gives the exact differences in wording. A notice that
names another version or variant of the license is not confirmed.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.llm.tables import column, free_name, read_table

# Notices by SPDX identifier; blank lines part the notices of one license.
TEMPLATES = {
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0.

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.
""",
    "MIT": """
Released under the MIT License.

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
""",
    "GPL-3.0": """
This work is licensed under the GNU General Public License, version 3.

This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
""",
    "BSD-3-Clause": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
""",
    "CC-BY-4.0": """
Licensed under CC BY 4.0.

This work is licensed under a Creative Commons Attribution 4.0 International License.
""",
    "CC-BY-NC-4.0": """
Licensed under CC BY-NC 4.0.

This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.
""",
    "LicenseRef-all-rights-reserved": """
All rights reserved.
""",
}
CUE = re.compile(r"licen[sc]|copyright|hereby granted|free software|redistribution|rights reserved|creative commons", re.I)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Words that tell a license from its variants, by what they stand for.
VARIANTS = {
    "lesser": "lesser", "library": "library", "affero": "affero", "sharealike": "sa", "sa": "sa", "noncommercial": "nc",
    "nc": "nc", "noderivatives": "nd", "noderivs": "nd", "nd": "nd",
}
VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)*")
LEVEL = 19  # lower levels skip over text that compresses badly and miss notices in it
NOTICES_TYPE = T.ArrayType(
    T.StructType()
    .add("license", T.StringType())
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("shared", T.DoubleType())
    .add("missing", T.ArrayType(T.StringType()))
    .add("added", T.ArrayType(T.StringType()))
)


@cache
def _templates() -> list[tuple[str, list[str], int, zstandard.ZstdCompressor, int]]:
    """``(license, words, characters, compressor, compressed size)`` of each notice."""
    found, plain = [], zstandard.ZstdCompressor(LEVEL)
    for name, notices in TEMPLATES.items():
        for notice in notices.strip().lower().split("\n\n"):
            data = notice.encode()
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words = [w[0] for w in WORD.finditer(notice)]
            found.append((name, words, len(notice), zstandard.ZstdCompressor(LEVEL, dict_data=known), len(plain.compress(data))))
    return found


def _confirm(template: list[str], words: list[str]) -> tuple[int, int, int, list[str], list[str]]:
    """Where ``words`` hold ``template`` best: first word, end, words shared, words missing, words added."""
    matcher = SequenceMatcher(None, template, words, autojunk=False)
    anchor = matcher.find_longest_match()
    first = max(0, anchor.b - anchor.a - len(template) // 8)
    part = words[first : anchor.b - anchor.a + len(template) + len(template) // 8 + 1]
    matcher.set_seq2(part)
    same = [m for m in matcher.get_matching_blocks() if m.size]
    if not same:
        return 0, 0, 0, template, []
    start, end = same[0].b, same[-1].b + same[-1].size
    missing, added = [], []
    for kind, a, a_end, b, b_end in matcher.get_opcodes():
        if kind != "equal":
            missing += template[a:a_end]
            added += part[max(b, start) : min(b_end, end)]
    return first + start, first + end, sum(m.size for m in same), missing, added


def _variants(words: list[str]) -> set[str]:
    return {VARIANTS[part] for word in words for part in word.split("-") if part in VARIANTS}


def _versions(words: list[str]) -> set[str]:
    return {found[1] for word in words if (found := VERSION.fullmatch(word))}


def _same_license(name: str, template: list[str], words: list[str], after: list[str]) -> bool:
    """Whether ``words`` name the variant and the version that ``template`` does.

    A version written otherwise, as in ``v3.0``, may be the word ``after`` them.
    """
    version = _versions([name.rsplit("-", 1)[-1]]) & _versions(template)
    return _variants(template) == _variants(words) and version <= _versions(words + after)


def _notice_at(text: str, low: int, cue: int, least_gain: float, least_shared: float) -> dict | None:
    """The notice around the character ``cue``, from ``low`` on, that shares most words with its template."""
    plain, ranked = zstandard.ZstdCompressor(LEVEL), []
    for name, template, length, compressor, size in _templates():
        # A notice that holds the cue lies within its own length of it, some added words included.
        first, last = max(low, cue - length * 5 // 4), cue + length * 5 // 4
        data = text[first:last].lower().encode("utf-8", "replace")
        ranked.append(((len(plain.compress(data)) - len(compressor.compress(data))) / size, name, template, first, last))
    best, most = None, 0
    for gain, name, template, first, last in sorted(ranked, reverse=True):
        if gain <= least_gain:
            break
        block = list(WORD.finditer(text, first, last))
        words = [w[0].lower() for w in block]
        start, end, shared, missing, added = _confirm(template, words)
        if shared >= least_shared * len(template) and shared > most and _same_license(name, template, words[start:end], words[end : end + 1]):
            most = shared
            best = {
                "license": name, "start": block[start].start(), "end": block[end - 1].end(),
                "shared": shared / len(template), "missing": missing, "added": added,
            }
    return best


def license_notices(text: str, least_gain: float = 0.1, least_shared: float = 0.8) -> list[dict]:
    """The license notices in ``text``, in order, none overlapping another.

    Templates are tried in order of the bytes they save, in terms of their own
    compressed size, as long as that is above ``least_gain``. A notice needs
    ``least_shared`` of its template's words, and its version and variant.
    """
    found, past = [], 0
    for cue in CUE.finditer(text):
        if cue.start() >= past and (notice := _notice_at(text, past, cue.start(), least_gain, least_shared)):
            found.append(notice)
            past = max(notice["end"], cue.end())
    return found


@F.pandas_udf(NOTICES_TYPE)
def _scan(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: license_notices(text) if text else [])


_scan = _scan.asNondeterministic()  # or else a filter on the result would scan every text again


def find_licenses(docs: DataFrame, text_col: str = "text", notices_col: str = "notices") -> DataFrame:
    """``docs`` with an array of the license notices in each text.

    A notice has its license, its place in code points, the share of the
    template's words it has, and the words missing from it or added to it. The
    array is empty for a NULL or empty text. If ``docs`` already has a column
    ``notices_col``, an underscore is appended to the new name.
    """
    return docs.withColumn(free_name(docs, notices_col), _scan(column(docs, text_col)))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in all ``documents``, one row each."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", F.inline("notices"))
