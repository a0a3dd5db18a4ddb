"""License notices in texts, found by comparing word pairs with templates.

A text's lines, its paragraphs and the whole text are candidates, and so are windows of a template's
length, placed where its rarer word pairs occur, so a notice is found within a longer line or text.
Any candidate alike enough holds one of these pairs at least. So texts without one are left alone,
and a candidate is compared with the templates that share one with it and are of similar size, by
the Dice coefficient of their sets of neighbouring word pairs. Sizes prune: sets of a and b pairs reach a coefficient of d only if the smaller one holds at least
d / (2 - d) times the pairs of the larger. Everything is built from DataFrame functions, without a
shuffle.
"""

from __future__ import annotations

import json
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.rows import read

DICE = 0.8
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_NAMES = {
    "MIT": ("the MIT License",), "ISC": ("the ISC License",), "Unlicense": ("the Unlicense",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"), "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"), "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"), "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    **{f"{short}-{v}.0": (f"the GNU {name}General Public License, version {v}",) for short, name, versions in
       (("GPL", "", (2, 3)), ("LGPL", "Lesser ", (3,)), ("AGPL", "Affero ", (3,))) for v in versions},
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    **{f"CC-{k}-{v}": (f"CC {k} {v}", f"the Creative Commons {name} {v} International License") for k, name in _CC.items() for v in ("3.0", "4.0")},
}
_PHRASES = ("SPDX-License-Identifier: {id}", "Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This project is distributed under the terms of {}.")
# The standard wording that stands at the head of files or in license files, by SPDX identifier.
_NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
        to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
        with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
        FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies.""",
}


_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are
    met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
    "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by
    the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_GNU_TEXT = """GNU {}GENERAL PUBLIC LICENSE Version {} Free Software Foundation, Inc. {}Everyone is permitted to copy and distribute verbatim copies of
    this license document, but changing it is not allowed."""
# Further notices, and the passages by which whole license texts are known.
_TEXTS = [
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format("""Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission. """)),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell,
        or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("GPL-2.0", _GNU.format("", 2)), ("LGPL-2.1", _GNU.format("Lesser ", "2.1").replace("program", "library")), ("LGPL-3.0", _GNU.format("Lesser ", 3)), ("AGPL-3.0", _GNU.format("Affero ", 3)),
    ("GPL-2.0", _GNU_TEXT.format("", "2, June 1991 Copyright (C) 1989, 1991", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA ")),
    *[(i, _GNU_TEXT.format(name, f"3, {date} 2007 Copyright (C) 2007", "<https://fsf.org/> "))
      for i, name, date in (("GPL-3.0", "", "29 June"), ("LGPL-3.0", "LESSER ", "29 June"), ("AGPL-3.0", "AFFERO ", "19 November"))],
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates, contributes to
        the creation of, or owns Covered Software."""),
    *[(f"CC-{k}-4.0", f"""By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative
        Commons {name} 4.0 International Public License""") for k, name in _CC.items()],
    *[(f"CC-{k}-3.0", f"Creative Commons Legal Code {name} 3.0 Unported") for k, name in _CC.items()],
]
# Words that tell relatives apart. A candidate must hold those of the template, and within a family no others.
_VERSIONS = ("2", "3", "4")
_FAMILIES = {"GPL": ("lesser", "affero"), "CC-BY": ("nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives"), "BSD": ("endorse",)}
# Words that turn a short statement into its opposite, also just before it.
_DENIALS = ("not", "never")
_STATEMENT_WORDS = 20


def templates() -> list[tuple[str, str]]:
    """Pairs of license identifier and wording: short statements and standard notices."""
    stated = dict.fromkeys((i, phrase.format(name, id=i)) for i, names in _NAMES.items() for name in names for phrase in _PHRASES)
    return list(stated) + _TEXTS + list(_NOTICES.items())


def labels() -> list[tuple[str, str]]:
    """Pairs of license identifier and wording that count as a line or paragraph of their own only."""
    return [(i, label) for i, names in _NAMES.items() for label in (f"License: {i}", *(name.removeprefix("the ") for name in names))]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _word_pairs(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _anchors(wordings: list[str], dice: float) -> dict[str, set[tuple[int, int, int]]]:
    """Rarer word pairs of the wordings, each with its places: number of the wording, words before
    it, words in the wording.

    A set that reaches ``dice`` lacks at most (2 - 2 dice) / (2 - dice) of a wording's pairs, so one
    pair more than that is enough. Pairs of few wordings and of long words count as rare, those of
    short words alone, such as "of the", only if no others are left."""
    times = Counter(pair for w in wordings for pair in _word_pairs(w))
    found: dict[str, set[tuple[int, int, int]]] = {}
    for t, (words, pairs) in enumerate((_words(w), _word_pairs(w)) for w in wordings):
        rare = set(sorted(pairs, key=lambda p: (max(map(len, p.split())) < 5, times[p], -len(p), p))[:int(len(pairs) * (2 - 2 * dice) / (2 - dice) + 1e-9) + 1])
        for i, pair in enumerate(map(" ".join, zip(words, words[1:]))):
            if pair in rare:
                found.setdefault(pair, set()).add((t, i, len(words)))
    return found


def _word_pairs_of(words: Column) -> Column:
    """Neighbouring words of an array, joined by a space."""
    return F.array_compact(F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b)))


def _constant(value: object, kind: str) -> Column:
    """A table that is part of the plan; it is parsed once, when the query is optimised."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def scan_licenses(documents: DataFrame, text_col: str = "text", wordings: list[tuple[str, str]] | None = None, dice: float = DICE) -> DataFrame:
    """Find the licenses that texts state or contain.

    Replaces the text by ``licenses``: for each license found its identifier, the highest ``dice``
    and the ``excerpt`` it was found in (within a longer line, its words in lower case), ordered by identifier, and ``license``, the best match (of
    equal ones the first by identifier) or null. Each candidate counts for the template it is most
    like. A null or empty text has no licenses. ``wordings`` (by default ``templates()`` and
    ``labels()``) become part of the plan, so they should be hundreds at most. Rows are independent
    of each other; other columns stay, unless they have one of the new names.
    """
    listed = [(i, w, False) for i, w in wordings] if wordings is not None else [*((i, w, False) for i, w in templates()), *((i, w, True) for i, w in labels())]
    listed = [x for x in listed if _word_pairs(x[1])]
    sizes = [len(_word_pairs(w)) for _, w, _ in listed] or [1]
    smaller = dice / (2 - dice)
    least, most = smaller * min(sizes), max(sizes) / smaller
    marks = [*_VERSIONS, *_DENIALS, *(w for words in _FAMILIES.values() for w in words)]

    def template(license: str, wording: str, label: bool) -> dict:
        own = set(_words(wording))
        bars = [w for family, words in _FAMILIES.items() if family in license for w in words if w not in own]
        if len(own) <= _STATEMENT_WORDS:
            bars += [w for w in _DENIALS if w not in own]
        return {"id": license, "pairs": _word_pairs(wording), "needs": [m for m in marks if m in own and m not in _DENIALS], "bars": bars, "label": label}

    known = _constant([template(*x) for x in listed], "array<struct<id:string,pairs:array<string>,needs:array<string>,bars:array<string>,label:boolean>>")
    anchors = _anchors([w for _, w, _ in listed], dice)
    places = _constant({pair: [{"t": t, "i": i, "n": n} for t, i, n in sorted(at)] for pair, at in anchors.items()}, "map<string,array<struct<t:int,i:int,n:int>>>")

    def cut(text: Column) -> Column:
        return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    def unit(excerpt: Column, whole: bool, words: Column, before: Column) -> Column:
        return F.struct(excerpt.alias("excerpt"), F.lit(whole).alias("whole"), words.alias("words"), before.alias("before"))

    nothing = F.array().cast("array<string>")
    every, hits = F.col("_every"), F.col("_hits")
    # Every match holds a rare pair, so texts without one are done here, and so are parts without one.
    found_at = F.filter(F.sequence(F.lit(0), F.size(every)), lambda i: F.concat(F.get(every, i), F.lit(" "), F.get(every, i + 1)).isin(list(anchors)))
    lines = F.zip_with(F.split("_text", "\n"), F.col("_lines"), lambda text, words: unit(text, True, words, nothing))
    paragraphs = F.transform(F.split("_text", r"\n\s*\n"), lambda text: unit(text, True, cut(text), nothing))
    # A window is a number, start * 100000 + length, as arrays of numbers lose repeats quickly.
    windows = F.array_distinct(F.flatten(F.transform(hits, lambda i: F.transform(
        places[F.concat(every[i], F.lit(" "), every[i + 1])], lambda p: F.greatest(i - p["i"], F.lit(0)).cast("long") * 100_000 + p["n"]))))

    def window(w: Column) -> Column:
        start = F.floor(w / 100_000).cast("int")
        words = F.slice(every, start + 1, (w % 100_000).cast("int"))
        return unit(F.array_join(words, " "), False, words, F.slice(every, F.greatest(start - 1, F.lit(1)), F.least(start, F.lit(2))))

    units = F.filter(F.concat(lines, paragraphs, F.array(unit(F.col("_text"), True, every, nothing)), F.transform(windows, window)),
                     lambda x: F.size(x["words"]).between(max(2, int(least)), int(4 * most) + 1))
    paired = F.transform(units, lambda x: F.struct(x["excerpt"].alias("excerpt"), x["whole"].alias("whole"), F.array_distinct(_word_pairs_of(x["words"])).alias("pairs"),
                                                   F.array_intersect(F.concat(x["words"], x["before"]), F.array(*map(F.lit, marks))).alias("marks")))
    # Each part meets the templates that share a rare pair with it.
    near = F.transform(F.col("_paired"), lambda x: F.struct(x.alias("x"), F.array_distinct(F.flatten(F.transform(
        F.filter(x["pairs"], lambda p: p.isin(list(anchors))), lambda p: F.transform(places[p], lambda at: at["t"])))).alias("near")))

    def compared(unit_: Column) -> Column:
        x = unit_["x"]

        def fits(t: Column) -> Column:
            a, b = F.size(x["pairs"]), F.size(t["pairs"])
            return ((a >= smaller * b) & (b >= smaller * a) & (x["whole"] | ~t["label"])
                    & (F.size(F.array_except(t["needs"], x["marks"])) == 0) & (F.size(F.array_intersect(t["bars"], x["marks"])) == 0))

        def scored(t: Column) -> Column:
            score = F.lit(2.0) * F.size(F.array_intersect(t["pairs"], x["pairs"])) / (F.size(t["pairs"]) + F.size(x["pairs"]))
            return F.struct(score.alias("dice"), t["id"].alias("license"), x["whole"].alias("whole"), x["excerpt"].alias("excerpt"))

        return F.array_max(F.transform(F.filter(F.transform(unit_["near"], lambda t: known[t]), fits), scored))

    scored = F.filter(F.transform(F.filter("_near", lambda u: F.size(u["near"]) > 0), compared), lambda m: m["dice"] >= dice)
    best = F.expr("""transform(array_sort(array_distinct(_found.license)), l -> array_max(transform(filter(_found, m -> m.license = l),
        m -> struct(m.dice AS dice, m.license AS license, m.whole AS whole, m.excerpt AS excerpt))))""")
    top = F.expr("""array_sort(licenses, (a, b) -> CASE WHEN a.dice > b.dice THEN -1 WHEN a.dice < b.dice THEN 1
        WHEN a.license < b.license THEN -1 ELSE 1 END)[0].license""")
    none = F.expr("cast(array() AS array<struct<dice:double,license:string,excerpt:string>>)")
    others = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in (text_col.lower(), "licenses", "license")]
    out = documents.select(*others, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    out = out.select(*others, "_text", F.transform(F.split("_text", "\n"), cut).alias("_lines"))
    out = out.select(*others, "_text", "_lines", F.flatten("_lines").alias("_every")).select(*others, "_text", "_lines", "_every", found_at.alias("_hits"))
    out = out.select(*others, F.when(F.size("_hits") > 0, paired).alias("_paired")).select(*others, near.alias("_near")).select(*others, scored.alias("_found"))
    out = out.select(*others, F.transform(best, lambda m: m.dropFields("whole")).alias("licenses"))
    out = out.select(*others, F.coalesce("licenses", none).alias("licenses"))
    return out.select(*others, "licenses", F.when(F.size("licenses") > 0, top).alias("license"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses stated in every document."""
    return scan_licenses(read(spark, tables_dir, "documents").select("doc_id", "text"))
