"""Licence notices in files, found through a positional index of rare words.

Each notice has a key phrase that must stand in the file word by word. The index
holds, for the two rarest words of every key phrase, their places in the notice;
how rare a word is comes from its document frequency over all files. A file's
index words are looked up, each gives the places where a notice would have to
start, and only starts on which both rare words agree are compared word by
word. Common words never open a comparison."""

from __future__ import annotations

import math
import pkgutil
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplan.llm.text import per_text, with_fields, words


class Notice(NamedTuple):
    label: str
    text: str  # the notice's words, lower case
    key: str = ""  # words of `text` that must all be there; empty: the whole notice


# Short forms by which files name their licence.
PHRASES = [
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
]

# Names that are no short forms.
NAMES = [
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl-3", "gnu affero general public license"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
]


def _whole(label: str, file: str, key: str) -> Notice:
    """A licence's whole text, from this package."""
    return Notice(label, b" ".join(words(pkgutil.get_data(__package__, f"licence_texts/{file}.txt"))).decode(), key)


def _gnu(label: str, name: str, version: str, either: str) -> Notice:
    """The notice that the GNU licences recommend for source files."""
    key = f"gnu {name} public license as published by the free software foundation {either}version {version}"
    return Notice(
        label, f"is free software you can redistribute it and or modify it under the terms of the {key} of the license"
        " or at your option any later version this program is distributed in the hope that it will be useful but without"
        " any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the"
        f" gnu {name} public license for more details you should have received a copy of the gnu {name} public license"
        " along with this program if not", key)


# The licences' whole texts and the notices they recommend for source files.
TEXTS = [
    _whole("mit", "MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    _whole("apache-2", "Apache-2.0", "apache license version 2 0 january 2004"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in"
           " compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"
           " unless required by applicable law or agreed to in writing software distributed under the license is"
           " distributed on an as is basis without warranties or conditions of any kind either express or implied see the"
           " license for the specific language governing permissions and limitations under the license",
           "you may not use this file except in compliance with the license"),
    _whole("gpl-2", "GPL-2", "gnu general public license version 2 june 1991"),
    _whole("gpl-3", "GPL-3", "gnu general public license version 3 29 june 2007"),
    _whole("lgpl", "LGPL-2.1", "gnu lesser general public license version 2 1 february 1999"),
    _whole("lgpl", "LGPL-3", "gnu lesser general public license version 3 29 june 2007"),
    *[_gnu(*kind, either) for either in ("either ", "") for kind in (
        ("gpl-2", "general", "2"), ("gpl-3", "general", "3"), ("lgpl", "lesser general", "2 1"),
        ("lgpl", "lesser general", "3"), ("agpl-3", "affero general", "3"))],
    _whole("bsd", "BSD-3-Clause", "redistribution and use in source and binary forms with or without modification are permitted"),
    _whole("bsd", "BSD-2-Clause", "redistribution and use in source and binary forms with or without modification are permitted"),
    _whole("isc", "ISC", "distribute this software for any purpose with or without fee is hereby granted"),
    _whole("mpl-2", "MPL-2.0", "mozilla public license version 2 0 1 definitions"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl"
           " was not distributed with this file you can obtain one at", "mozilla public license v 2 0"),
    _whole("unlicense", "Unlicense", "this is free and unencumbered software released into the public domain"),
    _whole("cc0", "CC0-1.0", "creative commons legal code cc0 1 0 universal"),
    _whole("cc-by-sa", "CC-BY-SA-4.0", "creative commons attribution sharealike 4 0 international public license"),
]
NOTICES = NAMES + TEXTS

RARE_WORDS = 2
RUN = 3  # words; a notice is measured by its runs, so inserted names do not matter
QUOTED = 0.5  # share of a licence's text from which the names in it are its own words


def _runs(found: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(found[i:] for i in range(RUN))))


def _shares(found: list[bytes], starts: list[int], size: int, runs: set[tuple[bytes, ...]]) -> Iterator[float]:
    """Share of a notice's `runs` that stand around each of the ascending `starts`.
    One window slides over the words, so repeats of a notice cost no more than its text."""
    more = size // 4  # room for words that the file inserts
    there, left, right = Counter(), 0, 0
    for start in starts:
        low, high = max(0, start - more), min(len(found), start + size + more) - RUN + 1
        for i in range(left, min(low, right)):
            run = tuple(found[i:i + RUN])
            if run in runs:
                there[run] -= 1
                if not there[run]:
                    del there[run]
        for i in range(max(low, right), high):
            run = tuple(found[i:i + RUN])
            if run in runs:
                there[run] += 1
        left, right = low, max(low, right, high)
        yield len(there) / len(runs)


class Found(NamedTuple):
    notice: int
    place: int  # of the key phrase's first word
    share: float  # of the notice's text that is there
    inside: bool = False  # stands in the text of another licence


class NoticeIndex:
    """Rare key words of the notices with their places, and the comparison."""

    def __init__(self, notices: list[Notice], idf: dict[bytes, float]):
        self.notices = []
        self.places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for n, notice in enumerate(notices):
            text, key = notice.text.encode().split(), (notice.key or notice.text).encode().split()
            at = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
            rare = sorted(set(key), key=lambda w: (-idf.get(w, math.inf), w))[:RARE_WORDS]
            for w in rare:
                self.places[w].append((n, at + key.index(w)))
            self.notices.append((len(text), key, at, len(rare), _runs(text) if notice.key else None, notice.label))

    def find(self, found: list[bytes]) -> list[Found]:
        """Every place in the words `found` where a key phrase stands, by start. Of texts
        with one label and place, such as versions of a licence, the best match counts."""
        if self.places.keys().isdisjoint(found):
            return []
        starts = Counter(
            (n, i - place) for i, w in enumerate(found) if w in self.places for n, place in self.places[w])
        standing = defaultdict(list)
        for (n, start), agree in starts.items():
            _, key, at, rare, _, _ = self.notices[n]
            if agree == rare and start + at >= 0 and found[start + at:start + at + len(key)] == key:
                standing[n].append(start)
        names, quotes = [], {}
        for n, begins in standing.items():
            size, _, at, _, runs, label = self.notices[n]
            if runs is None:
                names += [Found(n, start + at, 1.0) for start in begins]
                continue
            begins.sort()
            for start, share in zip(begins, _shares(found, begins, size, runs)):
                hit = Found(n, start + at, share)
                quotes[label, start + at] = max(quotes.get((label, start + at), hit), hit, key=lambda h: h.share)
        return self._placed(sorted([*names, *quotes.values()], key=lambda h: (h.place, h.notice)))

    def _placed(self, hits: list[Found]) -> list[Found]:
        """`hits`, by place, with `inside` for those in the well matched text of another licence."""
        ends: dict[str, int] = {}  # where the texts of a label met so far end
        placed = []
        for hit in hits:
            size, _, at, _, runs, label = self.notices[hit.notice]
            placed.append(hit._replace(inside=any(end > hit.place for other, end in ends.items() if other != label)))
            if runs is not None and hit.share >= QUOTED and not placed[-1].inside:
                ends[label] = max(ends.get(label, 0), hit.place - at + size)
        return placed


def word_rarity(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency of the given words over all texts. Comes back as
    one number for each word, however many documents there are."""
    met = per_text("words array<string>", lambda t: ([w.decode() for w in vocabulary.intersection(words(t))],))
    counts = (
        docs.select(F.explode(F.concat(met(text)["words"], F.array(F.lit("")))).alias("word"))
        .groupBy("word").count().collect()
    )
    n = {r["word"].encode(): r["count"] for r in counts}
    return {w: math.log((n.get(b"", 0) + 1) / (n.get(w, 0) + 1)) for w in vocabulary}


def with_licences(docs: DataFrame, notices: list[Notice], text: str = "text") -> DataFrame:
    """`docs` with `n_words` and `licences`: for each place where a notice's key
    phrase stands, the notice's number in `notices`, its label, the key phrase's
    first word (from 0), the share of the notice's text found around it, and whether it
    stands `inside` the text of another licence, as the GPL names its sisters.
    Texts without words, null ones too, have an empty list. Repeated rows and
    ties each keep their own row."""
    vocabulary = {w for n in notices for w in (n.key or n.text).encode().split()}
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices, word_rarity(docs, vocabulary, text)))
    labels = [n.label for n in notices]

    def scan(t: bytes) -> tuple:
        found = words(t)
        return len(found), [
            {"notice": h.notice, "label": labels[h.notice], "word": h.place, "share": h.share, "inside": h.inside}
            for h in index.value.find(found)]

    return with_fields(docs, per_text(
        "n_words long, licences array<struct<notice:int,label:string,word:long,share:double,inside:boolean>>", scan)(text))
