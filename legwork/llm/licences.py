"""Licence notices in documents, by likeness to licence templates.

Texts are lower-cased and reduced to words of letters and digits, so line breaks and comment marks don't count. A
passage is compared with a template by the Dice coefficient of their sets of word bigrams, 2 |A and B| / (|A| + |B|).
The passages are the windows of a text that begin and end where a run of the template's bigrams does; no other
window is more alike. A coefficient of t needs t / (2 - t) of the template's bigrams, so a text without any of a few chosen
ones has no such window and is ruled out by one search.

Notices of related licences differ in few words. Templates mark those that tell them apart, and a passage must have them.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence names and the words of their notices. Words between asterisks are needed in that order.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. *Neither the name* of the copyright holder nor the names of its "
        "contributors may be used to *endorse or promote* products derived from this software without specific prior "
        "written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}
# The GNU licences share their notices but for the licence's name, its version and the word for the work.
for _licence, _named, _version in [
    ("GPL-2.0", "*GNU General* Public License", "2"),
    ("GPL-3.0", "*GNU General* Public License", "3"),
    ("LGPL-2.1", "GNU *Lesser General* Public License", "2.1"),
    ("LGPL-3.0", "GNU *Lesser General* Public License", "3"),
    ("AGPL-3.0", "GNU *Affero General* Public License", "3"),
]:
    TEMPLATES[_licence] = [
        f"This work is licensed under the {_named}, *version {_version}*.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_named} as published "
        f"by the Free Software Foundation, either *version {_version}* of the License, or (at your option) any later version.",
    ]
# So do the Creative Commons licences, but for their conditions.
for _short, _conditions in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    TEMPLATES[f"CC-{_short}-4.0"] = [
        f"Licensed under *CC {_short} 4.0*.",
        f"This work is licensed under a Creative Commons *{_conditions} 4.0* International License.",
    ]
LEAST_LIKENESS = 0.8


def template_bigrams(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template, in order."""
    own = re.findall("[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(own, own[1:])})


def needed_bigrams(text: str) -> list[str]:
    """The pairs of neighbouring words between the asterisks of a template."""
    return sorted({gram for part in text.split("*")[1::2] for gram in template_bigrams(part)})


def _least_shared(size: int, likeness: float) -> int:
    """How many of a template's ``size`` bigrams a passage of at least ``likeness`` has."""
    return max(1, math.ceil(size * likeness / (2 - likeness) - 1e-9))


def _signs(entries: list[tuple[str, list[str], list[str]]], likeness: float) -> str:
    """A pattern that every lower-case text with a notice matches.

    A notice lacks few of its template's bigrams, so it has one of any greater number of them. The longest are
    taken, as they are rare elsewhere.
    """
    after: dict[str, set[str]] = {}
    for _, grams, _ in entries:
        for gram in sorted(grams, key=lambda g: (-len(g), g))[: len(grams) - _least_shared(len(grams), likeness) + 1]:
            first, second = gram.split(" ")
            after.setdefault(first, set()).add(second)
    pairs = "|".join(rf"{first}[^\p{{L}}\p{{N}}]+(?:{'|'.join(sorted(after[first]))})" for first in sorted(after))
    return rf"(?<![\p{{L}}\p{{N}}])(?:{pairs})(?![\p{{L}}\p{{N}}])"


def _computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that later filters read and don't compute again.

    The optimizer moves filters below plain columns and repeats their expressions there, inside
    array functions once for each element. It doesn't look into a generator.
    """
    return rows.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _windows(entry: Column, likeness: float) -> Column:
    """``rank, likeness, licence, first, last`` of the windows of ``_pairs`` that are like the template ``entry``."""
    at, size = entry["at"], F.size(entry["grams"])

    def measured(first: Column, last: Column) -> Column:
        return F.transform(
            F.array(F.array_distinct(F.slice("_pairs", first + 1, last - first + 1))),
            lambda own: F.struct(
                F.size(own).alias("size"),
                F.size(F.array_intersect(own, entry["grams"])).alias("shared"),
                (F.size(F.array_except(entry["needed"], own)) == 0).alias("told"),
            ),
        )[0]

    def window(first: Column, last: Column, m: Column) -> Column:
        return F.struct(
            (m["size"] + size - 3 * m["shared"]).alias("rank"),
            (2.0 * m["shared"] / (m["size"] + size)).alias("likeness"),
            entry["licence"].alias("licence"),
            first.alias("first"),
            last.alias("last"),
            m["told"].alias("told"),
        )

    def from_start(start: Column) -> Column:
        # Positions in ``at`` from the start on, as far as a window reaches.
        near = F.filter(
            F.slice(at, start["k"] + 1, entry["reach"]), lambda y, i: (i + 1 >= entry["least"]) & (y < start["first"] + entry["reach"])
        )
        ends = F.filter(near, lambda y, i: F.coalesce(F.get(near, i + 1) != y + 1, F.lit(True)))
        return F.transform(ends, lambda y: window(start["first"], y, measured(start["first"], y)))

    starts = F.filter(
        F.transform(at, lambda x, k: F.struct(x.alias("first"), k.alias("k"))),
        lambda s: F.coalesce(F.get(at, s["k"] - 1) != s["first"] - 1, F.lit(True))
        & F.coalesce(F.get(at, s["k"] + entry["least"] - 1) < s["first"] + entry["reach"], F.lit(False)),
    )
    return F.filter(F.flatten(F.transform(starts, from_start)), lambda w: w["told"] & (w["likeness"] >= likeness))


def licence_notices(
    docs: DataFrame, templates: dict[str, list[str]] | None = None, likeness: float = LEAST_LIKENESS
) -> DataFrame:
    """A row ``doc_id, licence, likeness, notice`` for each passage of ``docs`` that is like a licence template.

    A notice may stand anywhere in a text and run over several lines. Of passages that share words, the one
    stays that has most bigrams in common with its template, less those that only one of the two has; then the most alike, then
    the first licence by name. A notice repeated in a text counts each time. Null and empty texts have none;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    entries = [
        (name, template_bigrams(text), needed_bigrams(text))
        for name, texts in sorted((templates or TEMPLATES).items())
        for text in texts
    ]
    entries = [entry for entry in entries if entry[1]]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    if not entries:
        return rows.select("doc_id", F.lit("").alias("licence"), F.lit(0.0).alias("likeness"), F.col("_text").alias("notice")).limit(0)
    rows = rows.filter(F.lower("_text").rlike(_signs(entries, likeness)))
    # Each word with what follows it up to the next.
    rows = _computed(rows, "_tokens", F.regexp_extract_all("_text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0)))
    rows = _computed(rows, "_words", F.transform("_tokens", lambda t: F.lower(F.regexp_extract(t, r"^[\p{L}\p{N}]+", 0))))
    following = lambda w, i: F.concat(w, F.lit(" "), F.coalesce(F.get("_words", i + 1), F.lit("")))
    rows = _computed(rows, "_pairs", F.transform("_words", following))
    known = sorted({g for _, grams, _ in entries for g in grams})
    placed = F.transform("_pairs", lambda p, i: F.struct(i.alias("at"), p.alias("gram")))
    rows = _computed(rows, "_known", F.filter(placed, lambda h: h["gram"].isin(known)))

    def place(name: str, grams: list[str], needed: list[str]) -> Column:
        return F.struct(
            F.lit(name).alias("licence"),
            F.array(*map(F.lit, grams)).alias("grams"),
            F.array(*map(F.lit, needed)).cast("array<string>").alias("needed"),
            F.lit(_least_shared(len(grams), likeness)).alias("least"),
            # Twice the most bigrams of a window that is alike enough, as some may be repeated.
            F.lit(math.ceil(2 * len(grams) * (2 - likeness) / likeness)).alias("reach"),
            F.transform(F.filter("_known", lambda h: h["gram"].isin(grams)), lambda h: h["at"]).alias("at"),
        )

    likely = F.filter(F.array(*(place(*e) for e in entries)), lambda e: F.size(e["at"]) >= e["least"])
    rows = _computed(rows, "_likely", likely)
    rows = _computed(rows, "_found", F.array_sort(F.flatten(F.transform("_likely", lambda e: _windows(e, likeness)))))
    # The best first; a window of bigrams ends one word later than its last one starts.
    apart = lambda a, b: (a["last"] + 1 < b["first"]) | (b["last"] + 1 < a["first"])
    kept = F.aggregate(
        "_found",
        F.slice("_found", 1, 0),
        lambda best, w: F.when(F.forall(best, lambda b: apart(b, w)), F.concat(best, F.array(w))).otherwise(best),
    )
    rows = rows.select("doc_id", "_tokens", F.explode(kept).alias("_w"))
    notice = F.array_join(F.slice("_tokens", F.col("_w.first") + 1, F.col("_w.last") - F.col("_w.first") + 2), "")
    # Punctuation stays with the last word, what follows a space there doesn't.
    notice = F.regexp_replace(notice, r"\s[^\p{L}\p{N}]*$", "")
    return rows.select("doc_id", "_w.licence", "_w.likeness", notice.alias("notice"))
