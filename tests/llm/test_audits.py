"""Source divergence and filter audit against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from roadplan.llm import divergence, filter_audit, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def divergence_rows(docs: list[tuple], most: int = 200) -> set[tuple]:
    """docs: (text, lang, source)."""
    counts, met = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        met[lang or ""].update(set(found))
    rows = []
    for lang in {g[0] for g in counts}:
        kept = [w for w, n in met[lang].items() if n >= 3]

        def shares(n):
            total = sum(n[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (n[w] + 1) // total for w in kept}

        of = {s: shares(n) for (g, s), n in counts.items() if g == lang}
        whole = shares(sum((n for (g, _), n in counts.items() if g == lang), Counter()))
        for s, p in of.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), t.encode()) for t, q in of.items() if t != s]
            terms = [(-((p[w] - whole[w]) ** 2 // whole[w]), w.encode()) for w in kept if counts[lang, s][w] and p[w] > whole[w]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:most])):
                rows += [(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(sorted(found), 1)]
    return Counter(rows)


def test_divergence_of_documents(spark, small_tables, monkeypatch):
    docs = [(r["text"], r["lang"], r["source"]) for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    expected = divergence_rows(docs)
    assert Counter(map(tuple, jobs.source_term_divergence(spark, small_tables).collect())) == expected
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 300)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", 500)
    monkeypatch.setattr(divergence, "SQUARES_AT_ONCE", 1000)
    assert Counter(map(tuple, jobs.source_term_divergence(spark, small_tables).collect())) == expected


def test_divergence_of_odd_rows(spark, odd_documents):
    rows = [("a b ÉA é", None, "x"), ("a a B", "", None), ("a 1 b", None, ""), (None, "de", "x"), ("", "de", "y"), ("q r", "fr", "x"),
            ("z " * 50_000, None, "x"), ("a", None, "zz"), ("b", None, "x")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, rank int")
    assert Counter(map(tuple, divergence.source_divergence(docs).collect())) == divergence_rows(rows)
    repeated = docs.unionByName(docs).unionByName(docs)
    assert Counter(map(tuple, divergence.source_divergence(repeated, most_terms=1).collect())) == divergence_rows(rows * 3, 1)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_pair_values_of_sparse_and_large_counts():
    draw = np.random.default_rng(4)
    for rows, columns, cells in ((1, 5, 3), (5, 33, 20), (37, 20, 90), (3, 1, 2), (4, 9, 0)):
        at = draw.choice(rows * columns, cells, replace=False)
        row, column, n = at // columns, at % columns, draw.integers(1, 10**12, cells)
        totals = np.bincount(row, minlength=rows).astype(np.int64) * 0 + columns
        np.add.at(totals, row, n)
        table = [[0] * columns for _ in range(rows)]
        for r, c, v in zip(row.tolist(), column.tolist(), n.tolist()):
            table[r][c] = v
        p = [[1 + 10**9 * (v + 1) // t for v in line] for line, t in zip(table, totals.tolist())]
        expected = [[sum((x - y) ** 2 // y for x, y in zip(a, b)) for b in p] for a in p]
        assert divergence.pair_values(row, column, n, totals, columns).tolist() == expected


def audit_rows(docs: list[tuple]) -> Counter:
    """docs: (doc_id, text, source, good, toxic)."""
    first = {}
    for d, text, *_ in docs:
        if d is not None:
            first[text or ""] = min(first.get(text or "", d), d)
    parts = defaultdict(list)
    for d, text, source, good, toxic in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {f for f, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), d is not None and d > first[text])) if failed}
        parts[source or ""].append((fails, bool(good), bool(toxic)))
    rows, shapley = [], Counter()
    for part, marked in parts.items():
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                there = [m for m in marked if not m[0] & set(order[:step - 1])]
                removed = [m for m in there if f in m[0]]
                shapley[part, f] += len(removed)
                rows.append((part, "".join(order), step, len(there) - len(removed), len(removed),
                             sum(f in m[0] for m in marked) - len(removed), sum(m[0] == {f} for m in marked),
                             sum(m[1] for m in removed), sum(m[2] for m in removed)))
    return Counter((*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows)


def test_filter_audit_of_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text", "source")
    labels = {r["doc_id"]: (r["quality"] == 1, r["toxic"] == 1) for r in spark.read.parquet(f"{small_tables}/labels.parquet").collect()}
    expected = audit_rows([(*r, *labels.get(r["doc_id"], (False, False))) for r in docs.collect()])
    assert Counter(map(tuple, jobs.filter_order_audit(spark, small_tables).collect())) == expected


@pytest.mark.parametrize("cells", [filter_audit.MAX_CELLS, 64])
def test_failures_of_odd_rows(spark, odd_documents, monkeypatch, cells):
    """Repeated ids and rows, null ids, equal null and empty texts; also with a filter so
    small that it clears nothing."""
    monkeypatch.setattr(filter_audit.possible_repeats, "__defaults__", (cells,))
    got = filter_audit.with_failures(odd_documents)
    assert got.columns == ["doc_id", "source", "labels", "n_words", "failures"]
    repeats = Counter(r["doc_id"] for r in got.collect() if r["failures"] >= 16)
    assert repeats == {2: 1, 5: 1} and got.count() == odd_documents.count()
    docs = [(r["doc_id"], r["text"], r["source"], False, True) for r in odd_documents.collect()]
    flagged = got.selectExpr("*", "false as good", "true as toxic")
    assert Counter(map(tuple, filter_audit.filter_interactions(flagged).collect())) == audit_rows(docs)
    none = filter_audit.with_failures(odd_documents.limit(0)).selectExpr("*", "false as good", "true as toxic")
    assert filter_audit.filter_interactions(none).count() == 0
