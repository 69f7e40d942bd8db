"""License statements in texts, by phrases and by template automata.

A template is the wording of a license notice or text, in the words that remain after case and
punctuation are removed. ``[...]`` encloses optional words, ``{n}`` stands for up to ``n`` words that
authors replace, such as names, and ``a|b`` allows either word. Each template is compiled to an
automaton over words. A text holds the license if the automaton accepts a stretch of its words, so all
mandatory wording must match exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from rategraph.llm.texts import map_texts

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_MIT_TEXT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the
rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
persons to whom the software is furnished to do so subject to the following conditions the above copyright notice
and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of
the software the software is provided as is without warranty of any kind express or implied including but not limited
to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {10} be
liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of
or in connection with the software or the use or other dealings in the software
"""
_ISC_TEXT = """
permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies [the software is provided as
is and {10} disclaims all warranties with regard to this software]
"""
_BSD_TERMS = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met [1|a|i] redistributions of source code must retain the above copyright notice [unmodified] this list of
conditions and the following disclaimer [and] [2|b|ii] redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
"""
_NO_ENDORSEMENT = "be used to endorse or promote products derived from this software without specific prior written permission"
_ZLIB_TEXT = """
this software is provided as is without any express or implied warranty in no event will|shall the author|authors be held liable
for any damages arising from the use of this software permission is granted to anyone to use this software for any purpose
including commercial applications and to alter it and redistribute it freely subject to the following restrictions
"""


def _gnu_templates() -> list[tuple[str, str]]:
    """The notices that the GNU licenses recommend, and their usual short forms."""
    found = []
    for label, name, version in (
        ("gpl-2.0", "general", "2 [0]"), ("gpl-3.0", "general", "3 [0]"), ("lgpl-2.0", "library general", "2 [0]"),
        ("lgpl-2.1", "lesser general", "2 1"), ("lgpl-3.0", "lesser general", "3 [0]"),
        ("agpl-3.0", "affero general", "3 [0]"),
    ):
        license = f"gnu {name} public license|licence"
        publisher, later = "as published by the free software foundation", "[or at your option any later version]"
        found += [
            (label, f"{license} {publisher} [either] version {version} [of the license|licence] {later}"),
            (label, f"{license} version {version} {publisher} {later}"),
            (label, f"version {version} of the {license} {publisher} {later}"),
            (label, f"released|licensed|distributed|available under the [terms of the] {license} [version|v] {version} [or later]"),
            (label, f"released|licensed|distributed|available under the [terms of the] {license} v{version} [or later]"),
        ]
    return found


def _creative_commons_templates() -> list[tuple[str, str]]:
    """All six licenses in their versions, by full name and, after "licensed under", by short name."""
    words = {"nc": "[non] commercial|noncommercial", "nd": "[no] derivatives|derivs|noderivatives|noderivs", "sa": "[share] alike|sharealike"}
    found = []
    for kind in ("", "nc", "nd", "sa", "nc nd", "nc sa"):
        name = " ".join(["creative commons attribution", *(words[part] for part in kind.split())])
        for version in ("2 0", "2 5", "3 0", "4 0"):
            label = "-".join(["cc-by", *kind.split(), version.replace(" ", ".")])
            found.append((label, f"{name} [license|licence] [version|v] {version} [international|unported|generic] [license|licence]"))
            found.append((label, f"licensed under [a|the] cc {' '.join(['by', *kind.split()])} {version}"))
    return found


# pairs of a label and a template; a label may have several
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released|licensed|distributed under the [terms of the] mit license"),
    ("mit", _MIT_TEXT),
    ("isc", _ISC_TEXT),
    ("bsd-2-clause", f"{_BSD_TERMS} this software is provided by"),
    ("bsd-3-clause", f"{_BSD_TERMS} [and] [3|c|iii] neither the name|names of {{20}} may {_NO_ENDORSEMENT}"),
    ("bsd-3-clause", f"{_BSD_TERMS} [and] [3|c|iii] the name|names of {{20}} may not {_NO_ENDORSEMENT}"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v|version 2 0"),
    ("mpl-1.1", "subject to the mozilla public license version 1 1"),
    ("epl-2.0", "under the terms of the eclipse public license v|version 2 0"),
    ("epl-2.0", "under the terms of the eclipse public license 2 0"),
    ("epl-1.0", "under the terms of the eclipse public license v|version 1 0"),
    ("bsl-1.0", "distributed under the boost software license version 1 0"),
    ("zlib", _ZLIB_TEXT),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    *_gnu_templates(),
    *_creative_commons_templates(),
    ("cc0-1.0", "released|licensed|dedicated under|to cc0 [1 0]"),
    ("cc0-1.0", "creative commons cc0 1 0 universal"),
)
TEMPLATE_SCORE, PHRASE_SCORE = 1.0, 0.5

# A-Z in lower case; ASCII characters other than letters and digits part words
_TO_WORDS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256)
)


def license_words(text: str) -> list[bytes]:
    return text.encode().translate(_TO_WORDS).split()


class Automaton:
    """Accepts the word sequences that a template describes."""

    def __init__(self, template: str):
        self.step: list[tuple[frozenset[bytes] | None, int]] = []  # by state: the words that lead on, None for any
        self.skip: dict[int, list[int]] = {}  # by state: the states that it reaches without a word
        runs, run, opened = [], [], []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            state = len(self.step)
            if part == "[":
                opened.append(state)
            elif part == "]":
                self.skip.setdefault(opened.pop(), []).append(state)
            elif part[0] == "{":
                n = int(part[1:-1])
                self.step += [(None, state + i + 1) for i in range(n)]
                for i in range(n):
                    self.skip.setdefault(state + i, []).append(state + n)
            else:
                self.step.append((frozenset(part.encode().split(b"|")), state + 1))
            if part[0] in "[]{" or "|" in part or opened:
                runs, run = [*runs, run], []
            else:
                run.append(part)
        self.end = len(self.step)
        self.required = max([*runs, run], key=lambda words: len(" ".join(words)))
        self.wording = " ".join(self.required).encode()  # every accepted text holds these words in a row

    def _reach(self, states: set[int]) -> set[int]:
        found, queue = set(states), list(states)
        while queue:
            for state in self.skip.get(queue.pop(), ()):
                if state not in found:
                    found.add(state)
                    queue.append(state)
        return found

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest accepted stretch that begins at ``start``, or None."""
        states, end = self._reach({0}), None
        for at in range(start, len(words) + 1):
            if self.end in states:
                end = at
            if at == len(words):
                break
            steps = (self.step[state] for state in states if state < self.end)
            states = self._reach({to for allowed, to in steps if allowed is None or words[at] in allowed})
            if not states:
                break
        return end


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """The word positions at which a phrase stands in blank-joined words with a blank on either side."""
    wanted, places, word, last = b" " + phrase + b" ", [], 0, 0
    at = joined.find(wanted)
    while at >= 0:
        word += joined.count(b" ", last, at)
        places.append(word)
        last, at = at, joined.find(wanted, at + 1)
    return places


def find_licenses(text: str, phrases: dict[str, str], automata: list[tuple[str, Automaton]]) -> dict:
    words = license_words(text)
    joined = b" " + b" ".join(words) + b" "
    found = [(place, label) for phrase, label in phrases.items() for place in _places(joined, phrase.encode())]
    spans = []
    for label, automaton in automata:
        if automaton.wording in joined:
            opening = {word for state in automaton._reach({0}) for word in automaton.step[state][0]}
            done = 0
            for start in [i for i, word in enumerate(words) if word in opening]:
                if start >= done and (end := automaton.match(words, start)) is not None:
                    spans.append({"label": label, "start": start, "end": end})
                    done = end
    return {
        "n_words": len(words),
        "phrases": [{"label": label, "start": place} for place, label in sorted(found)],
        "templates": sorted(spans, key=lambda x: (x["start"], x["label"])),
        "score": TEMPLATE_SCORE if spans else PHRASE_SCORE if found else 0.0,
    }


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple = TEMPLATES) -> DataFrame:
    """License wording of every text: ``doc_id, n_words, phrases, templates, score``, one row per row.

    ``phrases`` and ``templates`` are arrays with a label and word positions, counted from 0. The score is
    1 if a template accepts part of the text, 0.5 if it only has a phrase, else 0. A null text counts as
    empty. Templates must begin with mandatory or optional words, not with a replaceable region.
    """

    def prepare():
        automata = [(label, Automaton(template)) for label, template in templates]

        def compute(ids: list, texts: list[str]) -> dict:
            rows = [find_licenses(text, phrases, automata) for text in texts]
            return {name: [row[name] for row in rows] for name in ("n_words", "phrases", "templates", "score")}

        return compute

    return map_texts(
        docs,
        prepare,
        "n_words long, phrases array<struct<label: string, start: long>>, "
        "templates array<struct<label: string, start: long, end: long>>, score double",
    )
