"""Licences that documents state, recognised sentence by sentence.

Known licence sentences are looked for in the normalised text, from the start of a sentence or line to the end of
one. A document's known sentences, in text order, are then matched against rules: a licence is found if the
rule's sentences occur in the rule's order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: GNU licences: short name, name in full, version, and date of the version.
_GNU = [("GPL", "General", "1", "February 1989"), ("GPL", "General", "2", "June 1991"), ("GPL", "General", "3", "29 June 2007"),
        ("LGPL", "Library General", "2", "June 1991"), ("LGPL", "Lesser General", "2.1", "February 1999"),
        ("LGPL", "Lesser General", "3", "29 June 2007"), ("AGPL", "Affero General", "3", "19 November 2007")]
#: Creative Commons licences: short name and name in full.
_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]


def _gnu_sentences(short: str, name: str, version: str, date: str) -> list[tuple[str, str]]:
    """Title and notices of a GNU licence. Its text ends with a notice to copy, which says nothing about the text's own document."""
    licence, key = f"GNU {name} Public License", f"{short.lower()}-{version}"
    terms = f"you can redistribute it and/or modify it under the terms of the {licence}"
    later = [f"{terms} as published by the Free Software Foundation, either version {version}{of}, or (at your option) any later version."
             for of in (" of the License", "")]
    only = [f"{terms} as published by the Free Software Foundation, version {version}{of}." for of in (" of the License", "")]
    only += [f"{terms} version {version} as published by the Free Software Foundation.", f"{terms}, version {version}."]
    number = [version] if "." in version else [version, f"{version}.0"]
    stated = [f"{begin} under the {licence}{v}{n}" for begin in ("Licensed", "Released", "This work is licensed", "This project is licensed", "This program is licensed")
              for v in (", version ", " v") for n in number]
    copied = [f"Copyright (C) {year} <name of author> This {what} is free software: {wording}"
              for year in ("<year>", "19yy") for what in ("program", "library") for wording in later]
    return [(f"{key}-title", f"{licence} Version {version}, {date}"), *[(f"{key}-example", w) for w in copied],
            *[(f"{key}-later", w) for w in [*later, *[f"{x} or {y}" for x in stated for y in ("later", "any later version")]]],
            *[(f"{key}-notice", w) for w in [*only, *stated]]]


def _commons_sentences(short: str, name: str) -> list[tuple[str, str]]:
    licence = f"Creative Commons {name} 4.0 International"
    return [(f"cc-{short.lower()}-4", wording) for wording in (
        f"Licensed under CC {short} 4.0.", f"This work is licensed under CC {short} 4.0.", f"Licensed under a {licence} License.",
        f"This work is licensed under a {licence} License.", f"This work is licensed under the {licence} License.",
        f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this {licence} "
        'Public License ("Public License").')]


#: Known licence sentences: an identifier and wordings as the licences and their usual notices give them.
SENTENCES: list[tuple[str, str]] = [
    ("mit-notice", "Released under the MIT License."),
    ("mit-notice", "Licensed under the MIT License."),
    ("mit-notice", "This project is licensed under the MIT License."),
    ("mit-title", "The MIT License (MIT)"),
    ("mit-title", "MIT License"),
    ("mit-grant", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
     'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights '
     'to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to '
     'whom the Software is furnished to do so, subject to the following conditions:'),
    ("mit-keep-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial "
     "portions of the Software."),
    ("as-is-software", 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
     'TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.'),
    ("apache-2-notice", "Licensed under the Apache License, Version 2.0."),
    ("apache-2-notice", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("apache-comply", "you may not use this file except in compliance with the License."),
    ("apache-2-title", "Apache License Version 2.0, January 2004"),
    ("apache-2-grant", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
     "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly "
     "perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form."),
    ("gnu-verbatim", "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    *[pair for licence in _GNU for pair in _gnu_sentences(*licence)],
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
     "disclaimer in the documentation and/or other materials provided with the distribution."),
    ("bsd-endorse", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission."),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl-2-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl-2-title", "Mozilla Public License Version 2.0"),
    ("mpl-2-grant", "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license:"),
    *[(f"epl-{v}-title", f"Eclipse Public License - v {v}.0") for v in (1, 2)],
    ("epl-terms", 'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT").'),
    *[("epl-1-notice", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which "
       f"accompanies this distribution, and is available at {at}www.eclipse.org/legal/epl-v10.html") for at in ("http://", "https://")],
    *[("epl-2-notice", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
       f"{v}2.0 which {which} available at {at}www.eclipse.org/legal/epl-2.0") for v in ("", "v. ", "v") for at in ("http://", "https://")
      for which in ("is", "accompanies this distribution, and is")],
    *[(f"epl-{v}-notice", f"{begin} under the Eclipse Public License{sign}{v}.0.") for v in (1, 2) for sign in (" ", " v", ", version ")
      for begin in ("Licensed", "This project is licensed")],
    ("cc0-title", "CC0 1.0 Universal"),
    ("cc0-waiver", "Affirmer makes the Waiver for the benefit of each member of the public at large and to the detriment of Affirmer's heirs and "
     "successors, fully intending that such Waiver shall not be subject to revocation, rescission, cancellation, termination, or any other legal or "
     "equitable action to disrupt the quiet enjoyment of the Work by the public as contemplated by Affirmer's express Statement of Purpose."),
    *[("cc0-notice", f"{begin} under {name}.") for begin in ("Licensed", "Released", "This work is licensed", "This work is released")
      for name in ("CC0", "CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal License")],
    ("cc0-notice", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software "
     "to the public domain worldwide."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    *[("unlicense", f"{begin} under the Unlicense.") for begin in ("Licensed", "Released", "This project is licensed")],
    ("zlib-grant", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
     "redistribute it freely, subject to the following restrictions:"),
    ("zlib-origin", "The origin of this software must not be misrepresented;"),
    ("boost-title", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("boost-notice", "Distributed under the Boost Software License, Version 1.0."),
    ("0bsd-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    *[pair for licence in _COMMONS for pair in _commons_sentences(*licence)],
    ("all-rights-reserved", "All rights reserved."),
]

#: Licences and the sentences that establish each, in order; those after "!" must be absent. BSD-2-Clause is what BSD-3-Clause leaves.
RULES: list[tuple[str, list[str]]] = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-title", "apache-2-grant"]),
    *[(f"{short}-{version if '.' in version else version + '.0'}-{which}", [f"{short.lower()}-{version}-{sentence}", *more])
      for short, _, version, _ in _GNU
      for which, sentence, more in (("or-later", "later", []), ("only", "notice", []), ("only", "title", ["gnu-verbatim", f"!{short.lower()}-{version}-later"]))],
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("MPL-2.0", ["mpl-2-title", "mpl-2-grant"]),
    *[(f"EPL-{v}.0", order) for v in (1, 2) for order in ([f"epl-{v}-notice"], [f"epl-{v}-title", "epl-terms"])],
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-title", "cc0-waiver"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib-grant", "zlib-origin"]),
    ("BSL-1.0", ["boost-title"]),
    ("BSL-1.0", ["boost-notice"]),
    ("0BSD", ["0bsd-grant"]),
    *[(f"CC-{short}-4.0", [f"cc-{short.lower()}-4"]) for short, _ in _COMMONS],
    ("all-rights-reserved", ["all-rights-reserved"]),
]
#: A licence's identifier in a source header states it too.
_IDENTIFIED = sorted({name for name, _ in RULES} - {"all-rights-reserved"})
SENTENCES += [(f"spdx-{name}", f"SPDX-License-Identifier: {name}") for name in _IDENTIFIED]
RULES += [(name, [f"spdx-{name}"]) for name in _IDENTIFIED]


def _words(wording: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", wording.lower()))


#: The sentence of each normalised wording.
_KNOWN = {_words(wording): sentence for sentence, wording in SENTENCES}
#: A known wording between two ends of lines or sentences, after a list number or letter if there is one. Its words may
#: themselves be parted by such ends. Longer wordings come first, because a shorter one can be their beginning.
_WORDING = r"(?md)^(?:(?:\d+|[a-z]) )?(" + "|".join(w.replace(" ", "[ \\n]") for w in sorted(_KNOWN, key=len, reverse=True)) + ")$"


def _normal(text: Column) -> Column:
    """Lower-case words, parted by a line feed where a line or sentence ends and by a space elsewhere."""
    # A point inside a number or name ("2.0") ends no sentence.
    lines = F.regexp_replace(F.lower(text), r"[.;:!?]\s", "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[\n ]*", "\n"))


def licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document that states a known licence sentence: doc_id, sentences, licences.

    `sentences` are identifiers in text order, repeats included, and `licences` those whose rules they
    fulfil, sorted; the list is empty if sentences match no rule. A sentence may be wrapped over lines, with
    comment marks or blank lines between them, and may follow an unfinished line. Documents without known
    sentences, such as null and empty texts, give no row; rows that repeat an id and its text give one.
    """
    known = F.create_map(*[F.lit(x) for pair in _KNOWN.items() for x in pair])
    found = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.regexp_extract_all(_normal(F.col(text)), F.lit(_WORDING), 1).alias("found"))
    listed = found.where(F.size("found") > 0).dropDuplicates(["doc_id", "text_hash"]).select(
        "doc_id", F.transform("found", lambda words: known[F.translate(words, "\n", " ")]).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.concat_ws("  ", "sentences"), F.lit(" "))
    matched = []
    for name, order in RULES:
        holds = sequence.like("%" + "%".join(f" {s} " for s in order if s[0] != "!") + "%")
        for absent in (s[1:] for s in order if s[0] == "!"):
            holds &= ~sequence.contains(f" {absent} ")
        matched.append(F.when(holds, F.lit(name)))
    names = F.array_sort(F.array_distinct(F.array_compact(F.array(*matched))))
    names = F.when(F.array_contains(names, "BSD-3-Clause"), F.array_remove(names, "BSD-2-Clause")).otherwise(names)
    return listed.select("doc_id", "sentences", names.alias("licences"))
