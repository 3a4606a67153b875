"""How the words of a corpus' sources differ, language by language.

The counts of a language's terms form a matrix with a row for each source and a
column for each term. It is dealt into blocks of columns, and each block is a K²
tree: a square is cut into K x K smaller ones, and those without any count are not
cut further. Two sources are compared by walking down the tree in both of their
rows at once. Where both meet an empty square, all of its terms have the same value
and are priced together; only cells that a source uses are compared one by one."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadplan.llm.joins import join_narrow
from roadplan.session import materialise

K = 2
SCALE = 1_000_000_000  # shares are whole parts of a billion
TERMS_PER_BLOCK = 8192
SQUARES_AT_ONCE = 1 << 18
COUNTED_AT_ONCE = 400_000  # terms that a task counts before it passes them on, about 100 MB

# Lower-cases A-Z; everything in ASCII but letters becomes a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of every group (lang, source) in a task: occurrences and documents. The
    empty term stands for the group itself."""
    names = ["lang", "source", "term", "n", "docs"]

    def passed_on():
        for (lang, source), (n, docs) in groups.items():
            terms = [b"", *n]
            columns = [[lang] * len(terms), [source] * len(terms), terms, [0, *n.values()], [0, *map(docs.__getitem__, n)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()])], names=names)

    groups = defaultdict(lambda: (Counter(), Counter()))
    size = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            n, docs = groups[lang, source]
            found = text.translate(_LETTERS).split()
            size -= len(n)
            n.update(found)
            docs.update(set(found))
            size += len(n)
            if size > COUNTED_AT_ONCE:
                yield from passed_on()
                groups.clear()
                size = 0
    yield from passed_on()


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (n + 1) / total), exact in 64 bits for totals up to 9e15."""
    rest, share = np.broadcast_arrays(n + 1, total)[0].copy(), 0
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def pair_values(row: np.ndarray, column: np.ndarray, n: np.ndarray, totals: np.ndarray, columns: int) -> np.ndarray:
    """Excess of every row over every other, summed over all columns. `row`, `column`
    and `n` give the cells with counts, `totals` what shares of a row refer to."""
    rows = len(totals)
    height = 0
    while K**height < rows:
        height += 1
    # Of every level the squares with counts, as sorted numbers.
    width = columns + 1
    full = [np.unique(row // K**h * width + column // K**h) for h in range(height + 1)]
    order = np.argsort(row * width + column)
    cells, counts = (row * width + column)[order], n[order]
    nothing = shares(np.zeros(rows, np.int64), totals)
    values = np.zeros((rows, rows), np.int64)
    empty = np.zeros((rows, rows), np.int64)  # columns that neither row uses

    def holds(h: int, a: np.ndarray, c: np.ndarray) -> np.ndarray:
        code = a * width + c
        return full[h][np.minimum(np.searchsorted(full[h], code), len(full[h]) - 1)] == code if len(full[h]) else code < 0

    def share_at(a: np.ndarray, c: np.ndarray) -> np.ndarray:
        share = nothing[a]
        used = holds(0, a, c)
        share[used] = shares(counts[np.searchsorted(cells, (a * width + c)[used])], totals[a[used]])
        return share

    step = np.stack(np.meshgrid(*[np.arange(K)] * 3, indexing="ij"), -1).reshape(-1, 3)
    tops = np.arange(-(-columns // K**height))
    waiting = [(height, np.stack([0 * tops, 0 * tops, tops], 1))]  # squares (a, c) and (b, c) side by side
    while waiting:
        h, pairs = waiting.pop()
        if len(pairs) > SQUARES_AT_ONCE:
            waiting += [(h, pairs[len(pairs) // 2:]), (h, pairs[:len(pairs) // 2])]
            continue
        a, b, c = pairs.T
        used = holds(h, a, c) | holds(h, b, c)
        side = K**h
        level = np.zeros((-(-rows // side),) * 2, np.int64)
        np.add.at(level, (a[~used], b[~used]), np.minimum(columns - c[~used] * side, side))
        empty += level.repeat(side, 0).repeat(side, 1)[:rows, :rows]
        a, b, c = pairs[used].T
        if h:
            side //= K
            below = (K * pairs[used][:, None, :] + step).reshape(-1, 3)
            below = below[(below[:, :2] * side < rows).all(1) & (below[:, 2] * side < columns)]
            waiting.append((h - 1, below))
        else:
            np.add.at(values, (a, b), excess(share_at(a, c), share_at(b, c)))
    return values + empty * excess(nothing[:, None], nothing)


def _compared(most: int):
    def compare(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
        """Pairs of sources and the telling terms of every source in one block."""
        sources, size = groups["sources"][0].as_py(), groups["terms"][0].as_py()
        names = [s["source"] for s in sources]
        totals = np.array([s["n"] for s in sources], np.int64) + size
        terms = terms.sort_by("term")
        items = terms["term"].to_pylist()
        used = terms["counts"].combine_chunks()
        column = np.repeat(np.arange(len(items)), used.value_lengths().to_numpy(zero_copy_only=False))
        place = {s: i for i, s in enumerate(names)}
        row = np.array([place[s] for s in used.flatten().field("source").to_pylist()], np.int64)
        n = used.flatten().field("n").to_numpy(zero_copy_only=False).astype(np.int64)
        values = pair_values(row, column, n, totals, len(items)) if size else np.zeros((len(names),) * 2, np.int64)
        out = [("pair", names[a], names[b], int(values[a, b])) for a in range(len(names)) for b in range(len(names)) if a != b]
        if len(n):
            whole = np.zeros(len(items), np.int64)
            np.add.at(whole, column, n)
            p, q = shares(n, totals[row]), shares(whole, np.int64(totals.sum() - (len(names) - 1) * size))[column]
            row, column, value = row[p > q], column[p > q], excess(p, q)[p > q]
            order = np.lexsort((column, -value, row))
            rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            out += [("term", names[row[i]], items[column[i]], int(value[i])) for i in order[rank < most].tolist()]
        part, source, item, value = zip(*out) if out else ((),) * 4
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(out), pa.string()), "source": pa.array(source, pa.string()),
            "part": pa.array(part, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})

    return compare


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200, text: str = "text",
                      lang: str = "lang", source: str = "source") -> DataFrame:
    """Rows (`lang`, `source`, `part`, `item`, `value`, `rank`) for every source of a
    language; null texts, languages and sources are empty strings.

    A term counts if at least `least_docs` documents of its language have it. A term's
    share p in a group is smoothed by one occurrence of each term, and value is
    (p - q)² / q in whole billionths. Part `pair` compares a source with each other
    one, over all terms. Part `term` lists the up to `most_terms` terms that stand out
    most against the whole language. Sources without terms are compared too; a
    language without terms has pairs of value 0. Memory grows with the square of a
    language's number of sources, as the result does."""
    words = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))],
                        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    counted = (
        words.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long")
        .withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs"))
    )
    terms = materialise(counted.filter((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs"))
    groups = (
        terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources"))
    )
    sizes = materialise(terms.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"))
                        .withColumn("blocks", F.ceil(F.greatest("terms", F.lit(1)) / TERMS_PER_BLOCK)))
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    dealt = join_narrow(terms.filter("term <> ''"), sizes, ["lang"], F.xxhash64("term")).withColumn("block", block)
    everywhere = groups.join(sizes, "lang").select(
        F.col("lang").alias("in_lang"), "sources", "terms", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("in_block"))
    found = materialise(
        dealt.select("lang", "block", "term", "counts").groupBy("lang", "block")
        .cogroup(everywhere.groupBy("in_lang", "in_block"))
        .applyInArrow(_compared(most_terms), "lang string, source string, part string, item string, value long"))
    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = found.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(
        found.filter("part = 'term'").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most_terms))
