"""Recognise licences in texts by their sentences.

A text is cut into sentences, which are compared in lower case and without
punctuation. Known licence sentences have identifiers; a text's identifiers, in
order and without the sentences between them, are matched against licence
rules. A rule is a run of identifiers. Rules are ordered: the first that matches
names the text's licence, so whole licence texts come before short notices.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.sources.tables import read_table

#: GNU licences with the versions in use, and their names in full.
GNU = {
    ("GPL", "GNU General Public License"): ("2.0", "3.0"),
    ("LGPL", "GNU Lesser General Public License"): ("2.1", "3.0"),
    ("LGPL", "GNU Library General Public License"): ("2.0",),
    ("AGPL", "GNU Affero General Public License"): ("3.0",),
}

#: Creative Commons licences by their code.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: What licences are called in notices such as "Released under the MIT License", by SPDX name where there is one.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache 2.0", "Apache Software License, Version 2.0", "Apache Software License 2.0",
                   "Apache License, Version 2.0 (the \"License\")"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "New BSD License",
                     "Modified BSD License", "Revised BSD License"],
    "BSD": ["BSD License", "BSD-style License"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0",
                "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0",
                "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License v. 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0",
                "Eclipse Public License 2.0", "EPL 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0",
                "CC0 1.0 Universal Public Domain Dedication"],
    "Unlicense": ["Unlicense"],
    "0BSD": ["0BSD", "Zero-Clause BSD License"],
    "Zlib": ["zlib License", "zlib"],
    "BSL-1.0": ["BSL 1.0", "Boost Software License, Version 1.0",
                "Boost Software License 1.0"],
}
for (_short, _long), _versions in GNU.items():
    for _version in _versions:
        _brief = _version.removesuffix(".0")
        _forms = [f"{name} {mark}{number}" for name in (_long, f"GNU {_short}", _short) for mark in ("", "v", "version ")
                  for number in {_version, _brief}] + [f"{_short}v{_brief}", f"GNU {_short}v{_brief}"]
        NAMES.setdefault(f"{_short}-{_version}-only", []).extend(
            [form + end for form in _forms for end in ("", " only", " license")])
        NAMES.setdefault(f"{_short}-{_version}-or-later", []).extend(
            [form + end for form in _forms for end in (" or later", " or any later version", "+",
                                                       " or (at your option) any later version")])
for _code, _long in CREATIVE_COMMONS.items():
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}"] + [
            f"Creative Commons {name}" for name in (
                f"{_long} {_version}", f"{_long} {_version} {_scope}", f"{_long} {_version} License",
                f"{_long} {_version} {_scope} License", f"{_long} License {_version}")]

#: Licence sentences by identifier. ``*`` stands for names of people and works.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the "
                       "following acknowledgement",
    "bsd-endorsing": "Neither the name of * may be used to endorse or promote products derived from this software "
                     "without specific prior written permission",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                    "except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at: http://www.apache.org/licenses/LICENSE-2.0",
    "apache-title": "Apache License. Version 2.0, January 2004",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc0-waiver": "To the extent possible under law, * has waived all copyright and related or neighboring rights to *",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "bsl-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "reserved": "All rights reserved",
}

#: Licences (SPDX names where there is one) by runs of sentence identifiers, first match first.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-grant", "apache-copy")),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-title",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsing")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsing")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-grant",)),
    ("MPL-2.0", ("mpl-grant",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("bsl-title",)),
]
for (_short, _long), _versions in GNU.items():
    for _version in _versions:
        _key, _number = f"{_short}-{_version}".lower(), _version.removesuffix(".0")
        _grant = (f"you can redistribute it and/or modify it under the terms of the {_long} as published by the Free "
                  "Software Foundation;")
        SENTENCES |= {
            f"{_key}-or-later-grant": f"{_grant} either version {_number} of the License, or (at your option) any later "
                                      "version",
            f"{_key}-only-grant": f"{_grant} version {_number} of the License",
            f"{_key}-title": f"{_long}. Version {_number}, *"}
        RULES += [(f"{_short}-{_version}-or-later", (f"{_key}-or-later-grant",)),
                  (f"{_short}-{_version}-only", (f"{_key}-only-grant",)),
                  (f"{_short}-{_version}-only", (f"{_key}-title",))]
RULES += [(_licence, (f"{_licence.lower()}-name",)) for _licence in NAMES]
RULES += [("all rights reserved", ("reserved",))]

#: Ends a sentence in a text made ready for the search; words are then parted by single blanks and line breaks.
_END = "\x01"
#: Between two words of a sentence: a blank or a line break, with the marks of a patch. An empty line is neither.
_GAP = r"(?: | ?\n[ +]*)"
#: Between two words with an end mark between them, a text may have any break.
_BREAK = rf"[ \n+{_END}]+"
#: What comes before a licence's name in a notice.
_OPENING = (rf"(?:(?:(?:[a-z0-9+]+{_GAP}){{1,6}}(?:is|are){_GAP})?(?:made{_GAP})?"
            rf"(?:(?:licensed|released|distributed|published|available){_GAP}under|governed{_GAP}by){_GAP}"
            rf"(?:(?:either|both){_GAP}(?:of{_GAP})?)?(?:(?:the|an?){_GAP})?"
            rf"(?:terms{_GAP}(?:and{_GAP}conditions{_GAP})?of{_GAP}(?:(?:either|both|the){_GAP}){{0,2}})?"
            rf"|(?:spdx{_GAP})?license(?:{_GAP}identifier)?{_BREAK})")
#: Joins the names of several licences in one notice.
_JOINT = rf"{_GAP}(?:or|and){_GAP}(?:the{_GAP})?"
#: Ends of sentences, and commas after a licence that is neither followed by its version nor by a choice.
_END_MARKS = r"[.!?:;]+(?=\s|$)|(?<=license|mit),(?=\s+(?!v|or\b|and\b))"


def _words(sentence: str) -> list[str]:
    """Words in lower case, ``*``, and ``.`` for each end mark within the sentence."""
    found = re.findall(r"[a-z0-9+]+|\*|[.!?:;]+(?=\s)", sentence.lower())
    return [x if x[0] not in ".!?:;" else "." for x in found]


def _plain(sentence: str) -> str:
    return " ".join(x for x in _words(sentence) if x != ".")


def _pattern(sentence: str) -> str:
    """Matches the sentence however its lines are broken."""
    pattern, gap = "", ""
    for word in _words(sentence):
        if word == ".":
            gap = _BREAK
        else:
            word = rf"[a-z0-9+ \n{_END}]{{1,200}}?" if word == "*" else word.replace("+", r"\+")
            pattern, gap = pattern + gap + word, _GAP
    return pattern


def sentence_ids(text: Column, sentences: dict[str, str] | None = None) -> Column:
    """Identifiers of the known sentences in a text, in order (none for null).

    A known sentence is found where it starts at the start of a line or after
    the end of another sentence, and ends likewise (or before "see", "which",
    "that" or "at"). It may run over several lines. Sentences end at a full stop,
    colon, semicolon, question or exclamation mark before white space, or at an
    empty line. Comment marks count as white space, so a line of them alone is
    empty. Without ``sentences``, notices that name a licence are found too,
    with every licence that they name ("under the MIT License or Apache 2.0").
    """
    known = SENTENCES if sentences is None else sentences
    names = {_plain(name): f"{licence.lower()}-name" for licence, forms in NAMES.items() for name in forms}
    names = names if sentences is None else {}
    longest = sorted(map(_pattern, known.values()), key=len, reverse=True)
    start, end = rf"(?:^|[\n{_END}])[ +]*(?:[a-z0-9] )?", rf" ?(?:[\n{_END}]|\z|(?:see|which|that|at) )"
    if names:
        named = f"(?:{'|'.join(map(_pattern, sorted(names, key=len, reverse=True)))})"
        # A further name follows the last match (\G) directly, behind "or" or "and".
        longest += [f"{_OPENING}{named}", rf"(?<=[ \n](?:or|and|the)[ \n]){named}"]
        start, end = rf"(?:{start}|(?<=[a-z0-9+])\G{_JOINT})", f"(?:{end}|{_JOINT}{named}(?:{end}|{_JOINT}))"
    pattern = f"{start}({'|'.join(longest)})(?={end})"
    # One literal: thousands of small ones take seconds to plan.
    table = F.str_to_map(F.lit("\n".join([f"{_plain(sentence)}\t{name}" for name, sentence in known.items()]
                                         + [f"under {name}\t{identifier}" for name, identifier in names.items()])),
                         F.lit("\n"), F.lit("\t"))

    marked = F.regexp_replace(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), _END_MARKS, _END)
    plain = F.regexp_replace(marked, rf"[^a-z0-9+\n{_END}]+", " ")

    def name(found: Column) -> Column:
        words = F.regexp_replace(found, rf"[ \n{_END}]+(?:\+*[ \n{_END}]+)*(?:\+(?=[a-z0-9]))*", " ")
        return F.coalesce(F.element_at(table, words), F.element_at(table, F.regexp_replace(words, f"^{_OPENING}", "under ")),
                          F.element_at(table, F.concat(F.lit("under "), words)),
                          *[F.when(words.rlike(f"^{_pattern(sentence)}$"), identifier)
                            for identifier, sentence in known.items() if "*" in sentence])

    found = F.transform(F.regexp_extract_all(plain, F.lit(pattern), F.lit(1)), name)
    return F.coalesce(found, F.array().cast("array<string>"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Add ``licence`` (the first rule that matches; null if none does),
    ``licences`` (of all matching rules, in rule order) and
    ``licence_sentences`` (identifiers in text order) to ``docs`` by its
    ``text``. Columns of those names are replaced. A sentence counts for one
    rule only, the first that matches from there on. A null or empty text has
    no licence, repeated rows get the same result, an empty table stays empty."""
    found = docs.withColumn("licence_sentences", sentence_ids(F.col("text")))
    runs = [" ".join(names) for _, names in RULES]
    places = F.split(F.lit("\n".join(runs)), "\n")
    licences = F.split(F.lit("\n".join(licence for licence, _ in RULES)), "\n")
    matches = F.regexp_extract_all(F.array_join("licence_sentences", " "),
                                   F.lit(rf"(?<![^ ])({'|'.join(map(re.escape, runs))})(?![^ ])"), F.lit(1))
    ordered = F.array_sort(F.transform(matches, lambda run: F.array_position(places, run).cast("int")))
    return (found.withColumn("licences", F.array_distinct(F.transform(ordered, lambda x: F.element_at(licences, x))))
            .withColumn("licence", F.get("licences", F.lit(0))))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences stated in each document."""
    return find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
