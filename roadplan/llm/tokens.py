"""Token counts of byte-level BPE vocabularies, without producing tokens.

A text is cut into pieces by the vocabulary's split rule; a piece's count is its
number of bytes less the merges it allows. Merges follow a heap of adjacent
pairs over a linked list of symbols, so a piece of n bytes costs O(n log n)
even when it is a megabyte without a space."""

from __future__ import annotations

import heapq
import json
import re
from itertools import chain

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplan.llm.text import per_text, with_fields

_SPACE = r"\t-\r \x85\xa0  -     　"
# White space with the word after it. No piece of the split rule reaches from a
# word into the white space that follows, so counts of these chunks add up.
_CHUNK = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_BITS = 20  # of a symbol's number; vocabularies have fewer than a million entries
_SYMBOL = (1 << _BITS) - 1
_PLACE_BITS = 32
_PLACE = (1 << _PLACE_BITS) - 1
REMEMBERED_CHUNKS = 800_000  # counts a Python worker keeps, about 120 MB
REMEMBERED_LENGTH = 40


def _byte_letters() -> list[str]:
    """The letter by which vocabulary files write each byte: itself where it is
    printable Latin-1, else the next free one from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TokenCounter(dict):
    """Maps a chunk of text to its number of tokens, remembering short chunks."""

    def __init__(self, first: list[int], merges: dict[int, int], special: re.Pattern | None):
        super().__init__()
        self.first, self.merges, self.special = first, merges, special

    def __reduce__(self):  # travels without what it remembers
        return TokenCounter, (self.first, self.merges, self.special)

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Reads a `tokenizer.json` holding a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            merges.setdefault(ids[left] << _BITS | ids[right], (rank + 1) << _BITS | ids[left + right])
        special = "|".join(re.escape(t["content"]) for t in spec["added_tokens"])
        return cls([ids[c] for c in _byte_letters()], merges, re.compile(special) if special else None)

    def __missing__(self, chunk: str) -> int:
        one_word = chunk.isalpha() or chunk[0] == " " and chunk[1:].isalpha()
        pieces = () if one_word else _PIECE.findall(chunk)
        n = sum(map(self.__getitem__, pieces)) if len(pieces) > 1 else self.merged(chunk.encode())
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = n
        return n

    def merged(self, piece: bytes) -> int:
        """Symbols left when the lowest-ranked adjacent pair has been merged, the
        leftmost first, until no pair is in the vocabulary."""
        left = len(piece)
        find = self.merges.get
        symbol = [*map(self.first.__getitem__, piece), -1]  # no pair with -1 is in `merges`
        after, before = list(range(1, left + 2)), list(range(-1, left))
        heap = []  # merge and place as one number, in the order they are due
        for i in range(left - 1):
            if merge := find(symbol[i] << _BITS | symbol[i + 1]):
                heap.append(merge << _PLACE_BITS | i)
        heapq.heapify(heap)
        while heap:
            due = heapq.heappop(heap)
            i, merge = due & _PLACE, due >> _PLACE_BITS
            j = after[i]
            if find(symbol[i] << _BITS | symbol[j]) != merge:
                continue  # one of the two has been merged with another neighbour
            symbol[i] = new = merge & _SYMBOL
            symbol[j] = -1
            after[i] = k = after[j]
            left -= 1
            if merge := find(new << _BITS | symbol[k]):
                heapq.heappush(heap, merge << _PLACE_BITS | i)
            before[k] = i
            h = before[i]
            if h >= 0 and (merge := find(symbol[h] << _BITS | new)):
                heapq.heappush(heap, merge << _PLACE_BITS | h)
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as one."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.__getitem__, chain.from_iterable(map(_CHUNK.findall, parts))))
        return sum(map(self.__getitem__, _CHUNK.findall(text)))


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """`docs` with `n_bytes` and `n_tokens` of the whole text and `over_limit`,
    whether it has more than `limit` tokens. `tokenizer` is the path of a
    `tokenizer.json`, read once here and sent to the executors (a few MB).
    Null and empty texts have no bytes and no tokens."""
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter.from_file(tokenizer))
    count = per_text("n_tokens long", lambda t: (counter.value.count(t.decode("utf-8", "replace")),))
    return (
        with_fields(docs, count(text))
        .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
