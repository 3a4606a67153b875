"""Benchmark passages in documents.

Every window of consecutive words of the test items is a pattern of one
Aho-Corasick automaton. It reads short codes of the items' words, all of one
length, so a document is scanned once, whatever the number of items, and places
in the codes map back to words and to places in the original text."""

from __future__ import annotations

import re
from functools import reduce
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplan.llm.text import _WORD_BYTES, per_text, with_fields, words
from roadplan.session import materialise

# Test items an automaton holds at most: about 150 MB of states in a Python worker.
# Larger benchmarks are dealt over several automata. Each reads the texts where they
# lie and passes on only what it finds.
MOST_BYTES = 2_000_000
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not start a character
_DIGITS = 128  # a state has at most so many successors
PASSAGES = "array<struct<first_word:long,end_word:long,start:long,end:long>>"


class PassageScanner:
    """The automaton over the windows of `width` words of items (id, text). An item
    with fewer words is one window. The id may be missing."""

    def __init__(self, items: list[tuple[str | None, bytes]], width: int):
        self.items, self.width = items, width
        vocabulary = sorted({w for _, text in items for w in words(text)})
        self.size = 1
        while _DIGITS**self.size < len(vocabulary):
            self.size += 1
        # Every place in a code has its own range of characters: no match starts
        # inside a word. Zeros stand for words that no item has.
        self.codes = {
            w: "".join(chr(1 + _DIGITS * i + n // _DIGITS**i % _DIGITS) for i in range(self.size))
            for n, w in enumerate(vocabulary)}
        windows: dict[str, tuple[int, set[str]]] = {}
        for item, text in items:
            codes = [self.codes[w] for w in words(text)]
            for i in range(max(1, len(codes) - width + 1) if codes else 0):
                windows.setdefault("".join(codes[i:i + width]), (min(width, len(codes)), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for window, value in windows.items():
            self.automaton.add_word(window, value)
        if windows:
            self.automaton.make_automaton()

    def __reduce__(self):  # travels as its items
        return PassageScanner, (self.items, self.width)

    def scan(self, text: bytes) -> tuple[int, list[dict], list[str]]:
        """Number of words, merged hit passages and the ids of the items found, if they have one."""
        found = words(text)
        if not len(self.automaton):
            return len(found), [], []
        passages, items = [], set()
        coded = "".join(map(self.codes.get, found, repeat("\0" * self.size)))
        for place, (length, of) in self.automaton.iter(coded):
            items |= of
            last = place // self.size
            first = last - length + 1
            while passages and passages[-1][0] >= first:  # windows end in order but may start earlier
                passages.pop()
            if passages and passages[-1][1] >= first:
                passages[-1][1] = last + 1
            else:
                passages.append([first, last + 1])
        return len(found), _places(text, passages), sorted(items - {None})


def _places(text: bytes, passages: list[list[int]]) -> list[dict]:
    """Word passages with their places in the text, in code points."""
    if not passages:
        return []
    bounds = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))]
    places, at, characters = [], 0, 0
    for first, end in passages:
        pair = []
        for to in (bounds[first][0], bounds[end - 1][1]):
            characters += len(text[at:to].translate(None, _CONTINUATION))
            at = to
            pair.append(characters)
        places.append({"first_word": first, "end_word": end, "start": pair[0], "end": pair[1]})
    return places


def _merged(passages: Column) -> Column:
    """Passages from several scans, those that touch or overlap joined."""
    def add(done: Column, p: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], p["end_word"]).alias("end_word"),
                          last["start"].alias("start"), F.greatest(last["end"], p["end"]).alias("end"))
        meets = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end_word"] >= p["first_word"])
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.array_append(done, p))

    return F.aggregate(F.array_sort(passages), F.filter(passages, lambda p: F.lit(False)), add)


def with_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int, text: str = "text",
                            most_bytes: int = MOST_BYTES) -> DataFrame:
    """`docs` with `n_words`, `passages` (word and code point ranges, ends exclusive,
    that occur in test items) and `items` (ids of these items as strings, sorted).

    `benchmark` has `item_id` and `text`; passages of items without an id count, but
    add nothing to `items`. Items without words are not looked for. Null and empty documents have no words and no passages."""
    items = benchmark.filter("text is not null").select(
        F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // most_bytes) or 1
    context = docs.sparkSession.sparkContext

    def scanner(part: int):
        chosen = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        return context.broadcast(PassageScanner([(r["id"], bytes(r["text"])) for r in chosen], width))

    if parts == 1:
        whole = scanner(0)
        return with_fields(docs, per_text(f"n_words long, passages {PASSAGES}, items array<string>", lambda t: whole.value.scan(t))(text))

    # What is found depends on the text alone, so equal texts share it.
    digest = F.sha2(F.coalesce(F.col(text).cast("binary"), F.lit(b"")), 256).alias("__text")

    def hits(part: int) -> DataFrame:
        automaton = scanner(part)

        def scan(t: bytes) -> tuple[list[dict]]:
            _, passages, ids = automaton.value.scan(t)
            return ([{"passages": passages, "items": ids}] if passages else [],)

        found = per_text(f"hits array<struct<passages:{PASSAGES},items:array<string>>>", scan)(text)
        rows = docs.select(digest, F.explode(found["hits"]).alias("hit"))
        return materialise(rows.dropDuplicates(["__text"]))

    passages, ids = (F.flatten(F.collect_list(f"hit.{name}")) for name in ("passages", "items"))
    merged = reduce(DataFrame.unionByName, map(hits, range(parts))).groupBy("__text").agg(
        passages.alias("__passages"), F.array_sort(F.array_distinct(ids)).alias("__items"))
    words_there = F.regexp_count(text, F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    return docs.withColumn("__text", digest).join(merged, "__text", "left").withColumns({
        "n_words": F.coalesce(words_there, F.lit(0)).cast("long"),
        "passages": _merged(F.coalesce("__passages", F.array().cast(PASSAGES))),
        "items": F.coalesce("__items", F.array().cast("array<string>")),
    }).drop("__text", "__passages", "__items")
