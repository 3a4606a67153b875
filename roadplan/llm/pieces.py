"""Encoding to and decoding from the pieces of a SentencePiece BPE vocabulary.

New words of many texts are encoded together in flat numpy arrays, round by round.
Neighbours that no piece can ever join cut the array into segments. A round finds
the best merge of every segment and applies it wherever it stands there, the
leftmost first where two overlap; settled segments leave the array, until no pair
is left. Words that a worker has met keep their pieces."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how pieces write a space
REMEMBERED_WORDS = 300_000  # that a Python worker keeps, about 80 MB
REMEMBERED_LENGTH = 40
CHARACTERS_AT_ONCE = 1 << 20

_BITS = 21  # of a symbol: a piece, or a character beyond the pieces
_SLOT_BITS = 20  # of the tables in which pairs are looked up
_LIFELESS = np.int64(1) << 40  # rank of neighbours that no piece joins
_BRIDGE = _LIFELESS - 1  # rank of neighbours that only a longer piece joins


def _byte_by_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _byte_by_byte)


class Pieces(dict):
    """Maps a word to its pieces' ids, as bytes of 32-bit numbers."""

    def __init__(self, model: bytes):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        names = [library.id_to_piece(i) for i in range(size)]
        if library.normalize(" ½　a ") != f"{SPACE}{SPACE}½　a{SPACE}" or not any(map(library.is_byte, range(256 + 8))):
            raise ValueError("only vocabularies with byte pieces and without text normalisation are supported")
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        joined = {p: i for i, p in enumerate(names) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) or len(p) > 1 and p[:2] == 2 * SPACE and p.strip(SPACE) for p in joined):
            raise ValueError("only vocabularies whose pieces start with at most one space and a word are supported")
        self.bytes = np.array([next(i for i in range(size) if names[i] == f"<0x{b:02X}>") for b in range(256)], np.int32)

        # What a piece stands for in a text, and what comes back for special ones. The
        # space of a piece in front of all others is none of the text.
        self.table = None  # `texts` for Arrow, made where it is used
        self.spaced = {i for p, i in joined.items() if p[0] == SPACE}
        self.texts = [p.replace(SPACE, " ").encode() for p in names]
        for b, i in enumerate(self.bytes.tolist()):
            self.texts[i] = bytes([b])
        for i in range(size):
            if library.is_control(i):
                self.texts[i] = b""
            elif library.is_unknown(i):
                self.texts[i] = " ⁇ ".encode()

        # Symbols are pieces; characters that are none follow by code point.
        self.size = size
        self.characters = np.arange(size, size + 0x110000, dtype=np.int32)
        for p, i in joined.items():
            if len(p) == 1:
                self.characters[ord(p)] = i
        symbols = {chr(c): int(self.characters[c]) for c in {ord(c) for p in joined for c in p}} | joined
        scores = np.array([library.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        best = {}
        for part in {p[i:j] for p in joined for i in range(len(p)) for j in range(i + 2, len(p) + 1)}:
            rank, made = (ranks[joined[part]], joined[part]) if part in joined else (int(_BRIDGE), 0)
            for k in range(1, len(part)):
                left, right = symbols.get(part[:k]), symbols.get(part[k:])
                if left is not None and right is not None:
                    best[left << _BITS | right] = rank, made
        self.pairs = np.array(sorted(best), np.int64)
        self.ranks = np.array([best[p][0] for p in self.pairs.tolist()], np.int64)
        self.made = np.array([best[p][1] for p in self.pairs.tolist()], np.int64)
        self.slots, left = [], np.arange(len(self.pairs))
        while len(left):  # pairs whose slot is taken go to the next table
            slot = self._slot(self.pairs[left], len(self.slots))
            table = np.full(1 << _SLOT_BITS, -1, np.int32)
            table[slot] = left
            self.slots.append(table)
            left = left[table[slot] != left]

        # Spaces in a row merge from the left into their longest piece. Where it comes out
        # whole whatever follows, long rows are cut into such pieces.
        most = max((len(p) for p in joined if not p.strip(SPACE)), default=0)
        self.cut = re.compile(f"[^{SPACE}](?={SPACE})")
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        if most > 1:
            rows = [self.encoded([SPACE * n])[0] for n in range(1, 2 * most + 1)]
            if all(rows[most + n - 1] == rows[most - 1] + rows[n - 1] for n in range(1, most + 1)):
                self.word = re.compile(f"{SPACE}{{{most}}}(?={SPACE})|{SPACE}*[^{SPACE}]+|{SPACE}+")

    def __reduce__(self):  # travels without the words it remembers
        return dict.__new__, (Pieces,), self.__dict__

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of pairs of symbols, and what they merge into."""
        pair = left << _BITS | right
        place = self.slots[0][self._slot(pair, 0)]
        for turn, table in enumerate(self.slots[1:], 1):
            other = np.flatnonzero((place >= 0) & (self.pairs[place] != pair))
            place[other] = table[self._slot(pair[other], turn)]
        known = (place >= 0) & (self.pairs[place] == pair)
        return np.where(known, self.ranks[place], _LIFELESS), self.made[place]

    @staticmethod
    def _slot(pair: np.ndarray, turn: int) -> np.ndarray:
        mixed = pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * turn * 0x5851F42D4C957F2D & 2**64 - 1)
        return (mixed >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def encoded(self, words: list[str]) -> list[bytes]:
        """Ids of every word's pieces, for words cut at `self.word`."""
        if not words:
            return []
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        symbols = self.characters[codes].astype(np.int64)
        symbols[ends] = (1 << _BITS) - 1  # joins nothing
        done = symbols.copy()  # pieces at the places where they start, -1 elsewhere
        places = np.arange(len(symbols))
        rank, made = self._rank(symbols[:-1], symbols[1:])
        rank, made = np.append(rank, _LIFELESS), np.append(made, 0)
        while len(rank):
            starts = np.flatnonzero(np.append(True, rank[:-1] == _LIFELESS))
            least = np.minimum.reduceat(rank, starts)
            length = np.diff(np.append(starts, len(rank)))
            alive = least < _BRIDGE
            if not alive.all():  # settled segments leave
                stay = np.repeat(alive, length)
                gone = ~stay
                done[places[gone]] = symbols[gone]
                symbols, places, rank, made = symbols[stay], places[stay], rank[stay], made[stay]
                least, length = least[alive], length[alive]
                if not len(rank):
                    break
                starts = np.cumsum(length) - length
            due = np.flatnonzero(rank == np.repeat(least, length))
            segment = np.searchsorted(starts, due, "right") - 1
            if len(due) > len(starts):
                several = np.bincount(segment)[segment] > 1
                chosen = self._at_once(symbols, rank, made, due[several], segment[several])
                due = np.sort(np.concatenate([due[~several], chosen]))
            symbols[due] = made[due]
            rank[due] = rank[due + 1]  # the last pair of a segment joins nothing
            done[places[due + 1]] = -1
            stay = np.ones(len(rank), bool)
            stay[due + 1] = False
            moved = due - np.arange(len(due))  # where merged symbols are without the others
            symbols, places, rank, made = symbols[stay], places[stay], rank[stay], made[stay]
            beside = np.zeros(len(rank) + 1, bool)  # the last is no place
            beside[moved] = beside[moved - 1] = True
            changed = np.flatnonzero(beside[:-1] & (rank != _LIFELESS))
            rank[changed], made[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return self._as_bytes(done, ends)

    def _at_once(self, symbols: np.ndarray, rank: np.ndarray, made: np.ndarray, due: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """The places of `due` that merge before anything else in their segment does."""
        # Of places in a row every other one is free.
        run = np.maximum.accumulate(np.where(np.append(True, np.diff(due) != 1), np.arange(len(due)), 0))
        free = (np.arange(len(due)) - run) % 2 == 0
        due, segment = due[free], segment[free]
        # A merge may make a pair that is as good or better; later places then wait.
        before = np.where(np.append(False, np.diff(due) == 2), made[np.append(0, due[:-1])], symbols[due - 1])
        before[due == 0] = symbols[-1]
        behind = symbols[np.minimum(due + 2, len(symbols) - 1)]
        turns = np.minimum(self._rank(before, made[due])[0], self._rank(made[due], behind)[0]) <= rank[due]
        turned = np.cumsum(turns) - turns
        start = np.append(True, segment[1:] != segment[:-1])
        return due[turned == turned[start][np.cumsum(start) - 1]]

    def _as_bytes(self, done: np.ndarray, ends: np.ndarray) -> list[bytes]:
        done[ends] = -1
        there = done >= 0
        upto = np.append(0, np.cumsum(there)[ends])
        ids = done[there]
        beyond = np.flatnonzero(ids >= self.size)
        if len(beyond):  # characters without a piece are spelt in bytes
            spelt = [chr(c).encode("utf-8", "replace") for c in (ids[beyond] - self.size).tolist()]
            length = np.ones(len(ids), np.int64)
            length[beyond] = [*map(len, spelt)]
            ends = np.append(0, np.cumsum(length))
            of_bytes = np.repeat(ids >= self.size, length)
            ids = np.repeat(ids, length)
            ids[of_bytes] = self.bytes[np.frombuffer(b"".join(spelt), np.uint8)]
            upto = ends[upto]
        flat = ids.astype(np.int32).tobytes()
        return [flat[a:b] for a, b in pairwise((4 * upto).tolist())]

    def _parts(self, text: str) -> Iterator[str]:
        """A text with its spaces marked, long ones cut before a space after a word."""
        marked = SPACE + text.replace(" ", SPACE)
        start = 0
        while len(marked) - start > CHARACTERS_AT_ONCE:
            cut = self.cut.search(marked, start + CHARACTERS_AT_ONCE)
            if not cut:
                break
            yield marked[start:cut.end()]
            start = cut.end()
        yield marked[start:]

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """Numbers of the texts with ids of their pieces, for a long text part by part."""
        waiting, size = [], 0
        for number, text in enumerate(texts):
            for part in self._parts(text) if text else [""]:
                waiting.append((number, part))
                size += len(part)
                if size > CHARACTERS_AT_ONCE:
                    yield from self._encode(waiting)
                    waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, parts: list[tuple[int, str]]) -> Iterator[tuple[int, bytes]]:
        cut = [self.word.findall(part) for _, part in parts]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [w for w in set().union(*cut) if w not in self]
        self.update(zip(new, self.encoded(new)))
        for (number, _), words in zip(parts, cut):
            yield number, b"".join(map(self.__getitem__, words))
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self[word]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[str]:
        """The texts that lists of pieces stand for, the lists one after another in `ids`
        and ended before `ends`. Broken characters come back as U+FFFD."""
        if self.table is None:
            self.table = pa.array(self.texts, pa.large_binary())
        joined = self.table.take(pa.array(ids))
        upto = np.append(0, np.frombuffer(joined.buffers()[1], np.int64)[1:len(ids) + 1])
        text = memoryview(joined.buffers()[2] or b"")
        visible = np.append(np.flatnonzero(np.diff(upto)), len(ids))
        start = 0
        for end in ends.tolist():
            first = visible[np.searchsorted(visible, start)]
            spaced = int(first < end and int(ids[first]) in self.spaced)
            yield str(text[upto[start]:upto[end]], "utf-8", "each-byte")[spaced:]
            start = end


def _shared(df: DataFrame, vocabulary: str):
    with open(vocabulary, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(Pieces(f.read()))


def with_piece_ids(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """`docs` with `piece_ids`, the whole text's pieces without begin or end marks.
    `vocabulary` is the path of a `.model` file, read once here and sent to the
    executors (half a MB). Null and empty texts have no pieces."""
    pieces = _shared(docs, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = bytearray(), np.zeros(len(texts) + 1, np.int64)
        for number, found in pieces.value.encode((t.as_py() or b"").decode("utf-8", "replace") for t in texts):
            ids += found
            sizes[number + 1] += len(found) // 4
        offsets = np.cumsum(sizes)
        ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    return docs.withColumn("piece_ids", encode(F.col(text).cast("binary")))


def with_decoded_text(docs: DataFrame, vocabulary: str, ids: str = "piece_ids") -> DataFrame:
    """`docs` with `decoded_text`, what the pieces in `ids` stand for. Null and empty
    lists give an empty text."""
    pieces = _shared(docs, vocabulary)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(pieces.value.decode(lists.flatten().to_numpy(zero_copy_only=False), ends), pa.string())

    return docs.withColumn("decoded_text", decode(F.col(ids)))
