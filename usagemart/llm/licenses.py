"""Finding licence notices in documents by their likeness to known notices.

Texts are normalised to words (lower case, letters and digits only). Any run of
words, also one that shares its line with others, is compared with a template
by the Dice coefficient of their sets of word pairs. A coefficient of at least
t needs t / (2 - t) of the template's pairs, so most texts are compared with no
template at all. The best run starts and ends where an unbroken stretch of the
template's pairs does, since a pair more of these only raises the coefficient;
only such runs are tried.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemart.llm.text import BLANKS, text_of

_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:")
_BSD_2 = (_BSD + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
          "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_NO_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission.")
_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                "acknowledgement: This product includes software developed by the organization.")


def _gnu(short: str, name: str, versions: list[str]) -> dict[str, list[str]]:
    """Notices of a GNU licence, with each version and with none."""
    work = f"This work is licensed under the GNU {name}"
    program = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    published = "as published by the Free Software Foundation"
    found = {short: [f"{work}.", f"{program} {published}."]}
    for v in versions:
        of = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
        found[of] = [f"{work}, version {v}.", f"{work} v{v}.", f"Released under the {of} License.", f"{program} version {v} {published}.",
                     f"{program} {published}, either version {v} of the License, or (at your option) any later version."]
    return found


def _creative_commons() -> dict[str, list[str]]:
    """Notices of the Creative Commons licences, with each version and with none."""
    words = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    scopes = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    found = {}
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        work = f"This work is licensed under a Creative Commons {'-'.join(words[t] for t in terms.split('-'))}"
        found[f"CC-{terms}"] = [f"Licensed under CC {terms}.", f"{work} License."]
        for v, scope in scopes.items():
            found[f"CC-{terms}-{v}"] = [f"Licensed under CC {terms} {v}.", f"{work} {v} {scope} License."]
    return found


#: Notices by which texts state their licence, by SPDX identifier. Where a notice leaves the version open, so does the name.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License."],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1.", "Licensed under the Apache License 1.1."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License."],
    "MIT": ["Released under the MIT License.", f"{_MIT}, subject to the following conditions:"],
    "MIT-0": [f"{_MIT}."],
    "ISC": ["Released under the ISC License.",
            f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [f"{_ISC}."],
    "BSD": ["Released under the BSD License.", _BSD],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", _BSD_2],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", f"{_BSD_2} 3. {_NO_ENDORSEMENT}"],
    "BSD-4-Clause": ["Released under the BSD 4-Clause License.", f"{_BSD_2} 3. {_ADVERTISING} 4. {_NO_ENDORSEMENT}"],
    "MPL": ["Licensed under the Mozilla Public License."],
    "MPL-1.1": ["Licensed under the Mozilla Public License, version 1.1.",
                'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
                "this file except in compliance with the License."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL": ["Licensed under the Eclipse Public License."],
    **{f"EPL-{v}": [f"Licensed under the Eclipse Public License, version {v}.",
                    *[f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {mark}{v}"
                      for mark in ("", "v", "v. ")]] for v in ("1.0", "2.0")},
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    **_gnu("GPL", "General Public License", ["1", "2", "3"]),
    **_gnu("LGPL", "Lesser General Public License", ["2.1", "3"]),
    "LGPL-2.0": _gnu("LGPL", "Library General Public License", ["2"])["LGPL-2.0"],
    **_gnu("AGPL", "Affero General Public License", ["3"]),
    **_creative_commons(),
    "CC0-1.0": ["Licensed under CC0 1.0.",
                "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "All-rights-reserved": ["All rights reserved."],
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _pairs(words: Column) -> Column:
    """The word pairs of a text in order, as hashes."""
    def pairs(w: Column) -> Column:
        n = F.greatest(F.size(w) - 1, F.lit(0))
        return F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.xxhash64(a, b))

    return _let(words, pairs)


def _template_pairs(notice: str) -> list[tuple[str, str]]:
    tokens = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    return list(zip(tokens, tokens[1:]))


def _hashes(pairs: Iterable[tuple[str, str]]) -> str:
    """The set of word pairs as a SQL array of hashes; words are letters and digits only."""
    return "array(" + ", ".join(f"xxhash64('{a}', '{b}')" for a, b in sorted(set(pairs))) + ")"


def _literal(least: float, known: list[tuple[str, list[tuple[str, str]]]]) -> Column:
    """Templates with the fewest pairs a run must share with them and the most pairs, repeated ones too, it can have."""
    def template(name: str, pairs: list[tuple[str, str]]) -> str:
        quoted = name.replace("\\", "\\\\").replace("'", "\\'")
        fewest = math.ceil(len(set(pairs)) * least / (2 - least) - 1e-9)
        most = math.floor(len(pairs) * (2 - least) / least + 1e-9)
        return f"named_struct('license', '{quoted}', 'pairs', {_hashes(pairs)}, 'fewest', {fewest}, 'most', {most})"

    # One expression for all: thousands of single columns take seconds to build.
    return F.expr("array(" + ", ".join(template(name, pairs) for name, pairs in known) + ")")


def _compare(run: Column, template: Column) -> Column:
    """Dice coefficient of a run's pairs and a template's, and by how much the pairs they share outnumber the others."""
    def measures(of: Column) -> Column:
        both = F.size(of) + F.size(template)
        return _let(F.size(F.array_intersect(of, template)),
                    lambda shared: F.struct((2 * shared / both).alias("dice"), (3 * shared - both).alias("surplus")))

    return _let(F.array_distinct(run), measures)


def _runs(of: Column, template: Column, least: float) -> Column:
    """Runs of the text's pairs ``of`` that are like the template."""
    def between_stretches(hits: Column) -> Column:
        marked = F.transform(hits, lambda at, i: F.struct(at.alias("at"), i.alias("rank")))
        firsts = F.filter(marked, lambda m: F.coalesce(F.get(hits, m["rank"] - 1), F.lit(-2)) != m["at"] - 1)
        lasts = F.filter(marked, lambda m: F.coalesce(F.get(hits, m["rank"] + 1), F.lit(-2)) != m["at"] + 1)

        def from_first(first: Column, ends: Column) -> Column:
            fitting = F.filter(ends, lambda last: (last["rank"] - first["rank"] + 1 >= template["fewest"])
                               & (last["at"] - first["at"] < template["most"]))
            return F.transform(fitting, lambda last: _let(
                _compare(F.slice(of, first["at"] + 1, last["at"] - first["at"] + 1), template["pairs"]),
                lambda m: F.struct(m["surplus"].alias("surplus"), m["dice"].alias("dice"), first["at"].alias("first"),
                                   last["at"].alias("last"), template.alias("template"))))

        # Stretches lie at least one pair apart, which bounds how many begin within a run.
        return _let(lasts, lambda ends: F.flatten(F.transform(firsts, lambda first, i: from_first(
            first, F.slice(ends, i + 1, F.floor(template["most"] / 2).cast("int") + 1)))))

    hits = F.filter(F.transform(of, lambda pair, i: F.when(F.array_contains(template["pairs"], pair), i)), lambda i: i.isNotNull())
    return F.filter(_let(hits, between_stretches), lambda run: run["dice"] >= least)


def _best(runs: Column) -> Column:
    """Of runs that overlap, the one with the largest surplus."""
    def add(kept: Column, run: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["first"] <= run["last"]) & (run["first"] <= k["last"]))
        return F.when(taken, kept).otherwise(F.array_append(kept, run))

    return _let(F.sort_array(runs, asc=False), lambda ordered: F.aggregate(ordered, F.slice(ordered, 1, 0), add))


def _notices(text: Column, near: Column, least: float) -> Column:
    """Notices of a text in order, compared with the templates ``near``."""
    def of_pieces(pieces: Column) -> Column:
        words = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, r"[^\p{L}\p{N}]+$", "")))
        ends = F.filter(F.transform(pieces, lambda p, i: F.when(F.contains(p, F.lit("\n")), i)), lambda i: i.isNotNull())

        def notice(run: Column, of: Column, ends: Column) -> Column:
            """The run, or the whole of its lines if they are like the template too."""
            def passage(dice: Column, first: Column, last: Column) -> Column:
                words = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
                return F.struct(run["template"]["license"].alias("license"), dice.alias("dice"), F.btrim(words, F.lit(BLANKS)).alias("passage"))

            def of_lines(lines: Column) -> Column:
                length = lines["last"] - lines["first"]
                whole = F.when(length <= run["template"]["most"],
                               _compare(F.slice(of, lines["first"] + 1, length), run["template"]["pairs"])["dice"])
                return _let(whole, lambda dice: F.when(dice >= least, passage(dice, lines["first"], lines["last"]))
                            .otherwise(passage(run["dice"], run["first"], run["last"] + 1)))

            before = F.array_max(F.filter(ends, lambda e: e < run["first"]))
            after = F.array_min(F.filter(ends, lambda e: e > run["last"]))
            return _let(F.struct(F.coalesce(before + 1, F.lit(0)).alias("first"), F.coalesce(after, F.size(pieces) - 1).alias("last")), of_lines)

        def of_pairs(of: Column) -> Column:
            best = _best(F.flatten(F.transform(near, lambda t: _runs(of, t, least))))
            in_order = F.array_sort(best, lambda a, b: a["first"] - b["first"])
            return _let(ends, lambda e: F.array_distinct(F.transform(in_order, lambda run: notice(run, of, e))))

        return _let(_pairs(words), of_pairs)

    return _let(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0)), of_pieces)


def find_notices(docs: DataFrame, least: float = 0.8, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """doc_id, licenses (those found, in order of name), best_dice and notices (license, dice, passage).

    One row per row of ``docs``; without notices, and for null or empty texts,
    the arrays are empty and best_dice is 0.
    """
    known = [(name, _template_pairs(notice)) for name, notices in (TEMPLATES if templates is None else templates).items() for notice in notices]
    words = F.filter(F.split(F.lower(text_of()), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    shared = F.array_intersect(_pairs(words), F.expr(_hashes(pair for _, pairs in known for pair in pairs)))
    near = _let(shared, lambda s: F.filter(_literal(least, known), lambda t: (F.size(s) >= t["fewest"]) & (t["fewest"] > 0)
                                           & (F.size(F.array_intersect(t["pairs"], s)) >= t["fewest"])))
    found = docs.select("doc_id", text_of().alias("text"), near.alias("near"))
    # Without a template nothing is searched.
    found = found.select("doc_id", F.when(F.size("near") > 0, _notices(F.col("text"), F.col("near"), least)).alias("notices"))
    found = found.select("doc_id", F.coalesce("notices", F.array().cast(found.schema["notices"].dataType)).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
                        F.coalesce(F.array_max("notices.dice"), F.lit(0.0)).alias("best_dice"), "notices")
