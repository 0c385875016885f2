"""Recognise licences in texts from the order of known licence sentences.

Sentences are normalised (lower case, letters and digits only) and looked up among known
ones; the identifiers found, in text order, are matched against rules that say which
sentences, one after another, make up a licence notice. ``SPDX-License-Identifier`` lines
name their licence themselves.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.batches import per_text

# Sentence identifier -> the sentence, as the licences and their usual notices word it.
SENTENCES = {
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-licensed": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-licensed": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "by-nc-licensed": "Licensed under CC BY-NC 4.0.",
    "by-licensed": "Licensed under CC BY 4.0.",
    "by-sa-licensed": "Licensed under CC BY-SA 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-others": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "reserved": "All rights reserved.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl1-title": "GNU General Public License Version 1, February 1989",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl2-title": "GNU Library General Public License Version 2, June 1991",
    "lgpl21-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl-title": "Mozilla Public License Version 2.0",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-and-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "unlicense-anyone": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waived": "has waived all copyright and related or neighboring rights to",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "epl1-title": "Eclipse Public License - v 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
}

# Licence -> the sentence sequences that state it. A licence's longer sequences come first.
RULES = {
    "MIT": [["mit-title", "mit-grant", "mit-condition"], ["mit-grant", "mit-condition"], ["mit-released"], ["mit-licensed"]],
    "Apache-2.0": [["apache-notice", "apache-compliance", "apache-copy"], ["apache-notice", "apache-compliance"], ["apache-licensed"], ["apache-title"]],
    "GPL-3.0": [["gpl3-licensed"], ["gpl3-title"]],
    "GPL-3.0-or-later": [["gpl-free", "gpl-hope"], ["gpl-free"]],
    "CC-BY-NC-4.0": [["by-nc-licensed"]],
    "CC-BY-4.0": [["by-licensed"]],
    "CC-BY-SA-4.0": [["by-sa-licensed"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", last] for last in ("bsd-names", "bsd-others", "bsd-author")],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "all-rights-reserved": [["reserved"]],
    "GPL-1.0": [["gpl1-title"]],
    "GPL-2.0": [["gpl2-title"]],
    "LGPL-2.0": [["lgpl2-title"]],
    "LGPL-2.1": [["lgpl21-title"]],
    "LGPL-3.0": [["lgpl3-title"]],
    "AGPL-3.0": [["agpl3-title"]],
    "MPL-2.0": [["mpl-subject", "mpl-copy"], ["mpl-subject"], ["mpl-title"]],
    "ISC": [["isc-grant"], ["isc-and-grant"]],
    "0BSD": [["0bsd-grant"]],
    "Unlicense": [["unlicense-free", "unlicense-anyone"], ["unlicense-free"]],
    "CC0-1.0": [["cc0-title"], ["cc0-waived"]],
    "BSL-1.0": [["boost-title", "boost-grant"], ["boost-title"], ["boost-grant"]],
    "Zlib": [["zlib-grant"]],
    "EPL-1.0": [["epl1-title"]],
    "EPL-2.0": [["epl2-title"]],
}

# Licence -> its names in sentences such as "Licensed under the ...".
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License v. 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"],
}
GNU = {"GPL": ("General", ["1.0", "2.0", "3.0"]), "LGPL": ("Lesser General", ["2.1", "3.0"]), "AGPL": ("Affero General", ["3.0"])}
COMMONS = {
    "BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"], "BY-NC": ["Attribution-NonCommercial", "Attribution-Noncommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"], "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
LATER = ["or later", "or any later version", "or (at your option) any later version"]


def state(licence: str, *texts: str) -> None:
    """Add a rule for a notice of these sentences, one after another."""
    SENTENCES.update({text: text for text in texts})
    RULES.setdefault(licence, []).append(list(texts))


def add_gnu_notices(licence: str, name: str, number: str) -> None:
    """The notices of the GNU licences, for this version alone and for later ones too."""
    terms = f"is free software; you can redistribute it and/or modify it under the terms of the {name}"
    free = "as published by the Free Software Foundation"
    for subject in ("This program ", "This library ", "This software ", ""):  # other names stand before the sentence
        hope = f"{subject}is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
        notices = [(f"{licence}-or-later", f"{terms} {free}; either version {number} of the License, {later}.") for later in LATER]
        notices += [(licence, f"{terms} {form}") for form in (f"version {number} {free}.", f"{free}; version {number} of the License.", f"{free}; either version {number} of the License.", f"{free}, version {number}.")]
        for own, text in notices:
            state(own, subject + text, hope)
            state(own, subject + text)


for _kind, (_name, _versions) in GNU.items():
    for _version in _versions:
        _number = _version.removesuffix(".0")
        add_gnu_notices(f"{_kind}-{_version}", f"GNU {_name} Public License", _number)
        _forms = [f"{_long}{_v}{_n}" for _long in (f"GNU {_name} Public License ", f"GNU {_kind} ", f"{_kind} ", _kind) for _v in ("version ", "v", "v. ", "") for _n in dict.fromkeys([_number, _version])]
        for _n in dict.fromkeys([_number, _version]):
            state(f"{_kind}-{_version}", f"under version {_n} of the GNU {_name} Public License")
            for _later in LATER:
                state(f"{_kind}-{_version}-or-later", f"under version {_n} of the GNU {_name} Public License {_later}")
        NAMES[f"{_kind}-{_version}"] = _forms
        NAMES[f"{_kind}-{_version}-or-later"] = [f"{_form} {_later}" for _form in _forms for _later in LATER] + [f"{_kind}-{_version}-or-later"]
add_gnu_notices("LGPL-2.0", "GNU Library General Public License", "2")
for _kind, _names in COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _forms = [f"Creative Commons {_name} {_version}{_more}" for _name in _names for _more in ("", " International License", " Unported License", " License")]
        NAMES[f"CC-{_kind}-{_version}"] = [f"CC {_kind} {_version}", *_forms, *[f"Creative Commons {_name} License {_version}" for _name in _names]]
for _licence, _names in NAMES.items():
    for _verb in ("Licensed", "Released", "Distributed", "Available", "Published"):
        for _link in ("under", "under the", "under a", "under the terms of the"):
            for _name in [*_names, _licence]:
                state(_licence, f"{_verb} {_link} {_name}")

RESERVED = "all-rights-reserved"
NEAR = 200  # characters; a licence this close after reserved rights grants them

WORD = re.compile(r"[^\W_]+")
DECLARED = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.:+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.:+-]*[\w+]\)*)*)")


def sentence_words(text: str) -> tuple[str, ...]:
    return tuple(WORD.findall(text.lower()))


def declared_licences(text: str) -> list[tuple[int, int, str]]:
    """``start, end, licence`` of the SPDX lines, named as in the rules; a choice or sum of licences stays one."""
    found = []
    for m in DECLARED.finditer(text):
        extra = max(0, m[1].count(")") - m[1].count("("))  # closes what was opened before the line
        name = m[1][:len(m[1]) - extra]
        named = re.sub(r"(GPL-[\d.]+)\+", r"\1-or-later", re.sub(r"(GPL-[\d.]+)-only\b", r"\1", name))
        found.append((m.start(), m.end() - extra, " ".join(named.split())))
    return found


class Recogniser:
    """Finds known sentences, wherever lines break or what signs stand between their words."""

    def __init__(self, sentences: dict[str, str], rules: dict[str, list[list[str]]]):
        # Word by word, the sentences make a tree; the key "" holds the identifier of one that ends there.
        self.tree: dict = {}
        starts: dict[str, set[str]] = {}
        for name, text in sentences.items():
            words, node = sentence_words(text), self.tree
            starts.setdefault(words[0], set()).add(words[1])
            for word in words:
                node = node.setdefault(word, {})
            node.setdefault("", name)
        # Each sentence is sought by its rarest kind of start: its first two words.
        self.start = re.compile(r"\b(?:" + "|".join(rf"{a}[\W_]+(?:{'|'.join(sorted(b))})\b" for a, b in sorted(starts.items())) + ")", re.IGNORECASE)
        same = {name: self.sentence_at(text, 0)[1] for name, text in sentences.items()}  # one identifier for equal wordings
        self.rules = {tuple(same[name] for name in r): licence for licence, own in reversed(rules.items()) for r in own}
        self.longest = max(map(len, self.rules), default=0)

    def sentence_at(self, text: str, at: int) -> tuple[int, str] | None:
        """End and identifier of the longest known sentence that starts at ``at``."""
        node, found = self.tree, None
        for word in WORD.finditer(text, at):
            node = node.get(word[0].lower())
            if node is None:
                break
            if "" in node:
                found = word.end(), node[""]
        return found

    def sentences(self, text: str) -> list[tuple[int, int, str]]:
        """``start, end, identifier`` of the known sentences, the longest at each place."""
        found, at = [], 0
        while m := self.start.search(text, at):
            at = m.start() + 1
            if known := self.sentence_at(text, m.start()):
                at = known[0]
                found.append((m.start(), *known))
        return found

    def licences(self, text: str) -> list[tuple[str, int, int]]:
        """``licence, start, end``: rules applied from the left, the longest that fits first."""
        found, at, result = self.sentences(text), 0, []
        names = tuple(name for _, _, name in found)
        while at < len(names):
            size = next((n for n in range(self.longest, 0, -1) if at + n <= len(names) and names[at:at + n] in self.rules), 0)
            if size:
                result.append((self.rules[names[at:at + size]], found[at][0], found[at + size - 1][1]))
            at += size or 1
        result += [(licence, start, end) for start, end, licence in declared_licences(text)]
        result.sort(key=lambda r: r[1:])
        return [r for r, after in zip(result, [*result[1:], None]) if r[0] != RESERVED or not after or after[0] == RESERVED or after[1] - r[2] > NEAR]


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: dict[str, list[list[str]]] = RULES) -> DataFrame:
    """``doc_id, licence, start, end``: a row for each licence notice in the texts of ``docs``.

    Places are in characters, the end exclusive. Repeated notices and repeated rows each
    count; texts that are null, empty or without a notice give no row. Sentences of a known
    licence that follow no rule (a lone condition, say) are not a notice, and neither are
    reserved rights right before a licence.
    """
    def start():
        known = Recogniser(sentences, rules)

        def compute(texts: pa.Array) -> dict:
            kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            return {"found": pa.array([[dict(zip(("licence", "start", "end"), f)) for f in known.licences(t or "")] for t in texts.to_pylist()], kind)}

        return compute

    return per_text(docs, start, "found array<struct<licence string, start bigint, end bigint>>").select("doc_id", F.inline("found"))
