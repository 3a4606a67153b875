"""Scans of single texts against plain restatements of their rules."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadplan.llm import decontaminate, jobs, licences, pii, quality, tokens, toxicity

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(spark, folder: str) -> dict[int, str]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@needs_tokenizer
def test_token_counts_are_those_of_the_tokenizer(spark, small_tables):
    library = Tokenizer.from_file(TOKENIZER)
    got = {r["doc_id"]: r for r in jobs.token_counts(spark, small_tables, TOKENIZER).collect()}
    for doc, text in texts(spark, small_tables).items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[doc]["n_tokens"], got[doc]["over_limit"]) == (n, n > 1024)
        assert got[doc]["n_bytes"] == len((text or "").encode())


@needs_tokenizer
@pytest.mark.parametrize("text", [
    "", " ", "   x", "a \n  b", "\x1c!\x1c", "it's THE'LL 's", "<|endoftext|>", " a<|endoftext|> <|endoftext", "caf\u00e9 \u0663\u00bd",
    "\u3000\u200b\u6f22\u5b57\U0001f600", "ab" * 3000, "\r\n\r\n x\t\ty  "])
def test_token_count_of_odd_texts(text):
    library = Tokenizer.from_file(TOKENIZER)
    assert tokens.TokenCounter.from_file(TOKENIZER).count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_licence_phrases_are_found_at_all_places(spark, small_tables):
    phrases = {p.text: p.label for p in licences.PHRASES}
    got = {r["doc_id"]: r for r in jobs.licence_scan(spark, small_tables).collect()}
    seen = 0
    for doc, text in texts(spark, small_tables).items():
        words = re.findall(WORD, lowered(text))
        hits = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                if words[i:i + len(phrase.split())] == phrase.split()]
        row = got[doc]
        assert (row["n_words"], row["n_base"]) == (len(words), len(hits))
        assert row["base_labels"] == ",".join(sorted({label for _, label in hits}))
        assert (row["first_word"], row["last_word"]) == (
            min((i for i, _ in hits), default=None), max((i for i, _ in hits), default=None))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1
        seen += bool(hits)
    assert seen


def test_licence_texts_need_their_key_phrase(spark):
    notice = next(n for n in licences.NOTICES if n.label == "bsd")
    cut = notice.text.replace("source and binary", "source or binary")
    docs = spark.createDataFrame([(1, f"x {notice.text}. Under the MIT license"), (2, cut), (3, None)], "doc_id int, text string")
    found = {r["doc_id"]: [(h["label"], h["word"], h["share"]) for h in r["licences"]]
             for r in licences.with_licences(docs, licences.PHRASES + licences.NOTICES).collect()}
    assert found == {1: [("bsd", 1, 1.0), ("mit", 1 + len(notice.text.split()), 1.0)], 2: [], 3: []}


GPL_HEADER = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""


def test_licence_score_measures_the_whole_text(spark, tmp_path):
    whole = {n.label: n.text for n in reversed(licences.TEXTS)}
    mit, gpl = whole["mit"], next(n.text for n in licences.TEXTS if n.key.endswith("june 2007"))
    rows = [GPL_HEADER, GPL_HEADER.replace("either version 3", "version 2"), f"MIT License. Copyright A. {mit}", mit[:120],
            gpl, gpl[:300], "Licensed under the GNU General Public License, version 3.", mit.replace("the authors", "a b c d e")]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in jobs.licence_scan(spark, str(tmp_path)).collect()}
    assert [got[i][0] for i in range(8)] == [
        "gpl-3", "gpl-2", "mit", "mit", "gpl-3", "gpl-3", "gpl-3", "mit"]
    assert got[2][1] == got[4][1] == got[6][1] == 1
    assert 0.2 < got[0][1] < 0.6 and got[3][1] < 0.2 and got[5][1] < 0.05 and 0.9 < got[7][1] < 1


def test_licences_named_inside_another_ones_text_are_marked(spark):
    gpl = next(n.text for n in licences.TEXTS if n.key.endswith("version 3 29 june 2007") and n.label == "gpl-3")
    lesser = "GNU Lesser General Public License"
    docs = spark.createDataFrame([(1, gpl), (2, f"{gpl} {lesser}"), (3, f"{lesser}. {gpl}"), (4, lesser)], "doc_id int, text string")
    own = {r["doc_id"]: {h["label"] for h in r["licences"] if not h["inside"]} for r in licences.with_licences(docs, licences.NOTICES).collect()}
    assert own == {1: {"gpl-3"}, 2: {"gpl-3", "lgpl"}, 3: {"gpl-3", "lgpl"}, 4: {"lgpl"}}


def test_share_of_repeated_notices():
    words = "a b c d e a b c x d e f a b a b c d".split() * 20
    runs = set(zip(*("a b c d e f".split()[i:] for i in range(3))))
    for starts in ([0, 1, 5, 200, 201], list(range(-3, len(words))), []):
        around = [words[max(0, s - 2):max(0, s + 10)] for s in starts]
        expected = [len(runs & set(zip(w, w[1:], w[2:]))) / len(runs) for w in around]
        assert list(licences._shares(words, starts, 8, runs)) == expected


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    spans = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or (
                    kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and 10 <= len(digits) <= 15:
                spans.append((m.start(), order, m.end(), kind))
    return sorted(spans)


def test_personal_data_spans(spark, small_tables):
    got = {r["doc_id"]: r for r in jobs.personal_data(spark, small_tables).collect()}
    seen = set()
    for doc, text in texts(spark, small_tables).items():
        spans = [f"{kind}:{start}:{end}" for start, _, end, kind in base_spans(text or "")]
        assert got[doc]["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(got[doc]["spans"].split(","))
        seen |= {s.split(":")[0] for s in spans}
    assert seen == {"email", "ip", "card", "phone"}


def test_personal_data_in_odd_places(spark):
    """Addresses and numbers made up for the test."""
    rows = ["a@b.co_x@y.zz", "\u00e9\U0001f600 10.0.0.256 001.2.3.4.5.6.7.8", "4111 1111 1111 1111-4111111111111111",
            "+44 (20) 7946-0958)+1", "mail m@x", "a." * 50_000 + "@", "IBAN GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"]
    found = pii.with_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"))
    spans = {r["doc_id"]: [tuple(s)[:4] for s in r["personal_data"]] for r in found.collect()}
    for i, text in enumerate(rows):
        assert [s for s in spans[i] if s[3] != "iban"] == base_spans(text)
    assert [s[3] for s in spans[6]] == ["iban"] and not spans[7]


def test_account_numbers_end_where_their_country_says(spark):
    """Published example numbers in sentences made up for the test."""
    gb, de, no = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO9386011117947"
    rows = {
        f"Send it to {gb} Please": [gb], f"{gb} 2024 and {de} A": [gb, de], f"{gb} {de} {no} X1": [gb, de, no],
        f"\U0001f600 AT12 {gb} THANKS": [gb], f"{gb}1 {gb}x x{gb}": [], f"{no}, {de.replace(' ', '')}.": [no, de.replace(" ", "")]}
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    for r in pii.with_personal_data(docs, [k for k in pii.KINDS if k.name == "iban"]).collect():
        assert [s["value"] for s in r["personal_data"]] == rows[r["text"]]
        assert all(r["text"][s["start"]:s["end"]] == s["value"] for s in r["personal_data"])


def test_personal_data_in_long_tables_of_numbers(spark):
    """Addresses and phone numbers made up for the test, more than are summed at once."""
    rows = [" ".join(f"10.0.{i % 300}.7 +49 30 {i:07}" for i in range(n)) for n in (1, 63, 64, 65, 128, 20_000)]
    found = pii.with_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).collect()
    assert {r["doc_id"]: [tuple(s)[:4] for s in r["personal_data"]] for r in found} == {i: base_spans(t) for i, t in enumerate(rows)}


def test_dates_count_next_to_a_word_for_birth(spark):
    """Dates made up for the test."""
    rows = {"born on 1987-03-09.": ["1987-03-09"], "released on 1987-03-09.": [], "DOB 3/9/1987, since 1.2.2020": ["3/9/1987"],
            "date of birth: 31.12.1999": ["31.12.1999"], "born 31.13.1999 or 1-1987-03-09": []}
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    for r in pii.with_personal_data(docs, [k for k in pii.KINDS if k.name == "birth"]).collect():
        assert [s["value"] for s in r["personal_data"]] == rows[r["text"]]


def repeated_words(words: list[str], width: int = 8) -> int:
    windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    again = {i for i, w in enumerate(windows) if windows.count(w) > 1}
    return len({i + k for i in again for k in range(width)})


def test_quality_measures(spark, small_tables):
    got = {r["doc_id"]: r for r in jobs.document_quality(spark, small_tables).collect()}
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{small_tables}/labels.parquet").collect()}
    agree = []
    for doc, text in texts(spark, small_tables).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = got[doc]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        if len(words) < 1500:
            assert row["n_repeat_words"] == repeated_words(words)
        assert row["base_failed"] == (len(words) < 20 or 100 * row["n_repeat_words"] > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])
        if doc in labels and not row["base_failed"]:
            agree.append(row["kept"] == bool(labels[doc]))
    assert sum(agree) > 0.95 * len(agree)


def test_quality_training_sample_is_bounded(spark, monkeypatch):
    """Repeated ids and a text of many lines, made up for the test."""
    monkeypatch.setattr(quality, "fit", lambda documents, good: [len(rows) for rows in documents])
    docs = spark.createDataFrame([(1, f"{i} a\nb\nc") for i in range(50)] + [(2, "d\n" * 5000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality.train_line_model(docs, labels, most=10, most_lines=2) == [2] * 10
    assert sorted(quality.train_line_model(docs, labels)) == [3] * 50 + [quality.TRAINING_LINES]


def test_quality_training_lines_come_from_the_whole_text():
    """The last lines of a long invented text are chosen as often as the first."""
    places = []
    for i in range(200):
        text = "".join(f"{'w ' * (1 + line // 100)}{i}\n" for line in range(800)).encode()
        lines = quality.sampled_lines(text, 2 * quality.CHAIN)
        assert len(lines) == 2 * quality.CHAIN
        places += [round(line[1] * 8) for line in lines]  # words in the line, at most 8
    assert min(places) == 2 and 0.05 < sum(p == 2 for p in places) / len(places) < 0.2
    assert 0.15 < sum(p == 8 for p in places) / len(places) < 0.35  # the last quarter
    assert quality.sampled_lines(b"a\n\nb\nc", 3) == quality.line_features(b"a\n\nb\nc")


def test_viterbi_finds_the_likeliest_labels():
    """Against all label sequences of short invented feature rows."""
    import itertools

    import numpy as np

    random = np.random.default_rng(1)
    for _ in range(30):
        model = quality.LineModel(random.normal(size=(quality.N_FEATURES, 2)), random.normal(size=(2, 2)))
        rows = random.random((5, quality.N_FEATURES))
        emit = rows @ model.emit

        def score(path):
            return sum(emit[i, y] for i, y in enumerate(path)) + sum(model.step[a, b] for a, b in zip(path, path[1:]))

        assert tuple(model.labels(rows.tolist())) == max(itertools.product((0, 1), repeat=5), key=score)


def benchmark_hits(text: str, items: dict[str, str], width: int) -> tuple[int, int, list[str]]:
    words, hit, found = re.findall(WORD, lowered(text)), set(), []
    for item, of in items.items():
        own = re.findall(WORD, lowered(of))
        windows = {tuple(own[i:i + width]) for i in range(max(1, len(own) - width + 1))} - {()}
        size = min(width, len(own))
        places = [i for i in range(len(words)) if tuple(words[i:i + size]) in windows]
        hit |= {i + k for i in places for k in range(size)}
        found += [item] * bool(places)
    return len(words), len(hit), sorted(found)


def test_benchmark_words_are_hit(spark, small_tables):
    items = {str(r["item_id"]): r["text"] for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()}
    got = {r["doc_id"]: r for r in jobs.benchmark_overlap(spark, small_tables).collect()}
    seen = 0
    for doc, text in texts(spark, small_tables).items():
        if len(text or "") > 20_000:
            continue
        n_words, n_hit, found = benchmark_hits(text, items, 10)
        row = got[doc]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (n_words, n_hit, len(found), n_hit > 0)
        assert row["items_sha256"] == sha256(",".join(found).encode()).hexdigest()
        seen += n_hit > 0
    assert seen


@pytest.mark.parametrize("most_bytes", [2_000_000, 30])
def test_benchmark_passages_map_to_the_text(spark, most_bytes):
    """In one pass and in several; short, repeated and overlapping invented items."""
    items = {"7": "The quick brown fox jumps", "10": "fox jumps", "9": "brown fox jumps over", "3": "...", "8": "fox jumps"}
    benchmark = spark.createDataFrame([*items.items(), (None, "lazy dog"), ("5", None)], "item_id string, text string")
    docs = ["\u00c9t\u00e9: THE quick, brown FOX jumps over it. Fox; jumps!", "fox", None, "quick brown fox jumped", "fox jumps fox jumps"]
    found = decontaminate.with_benchmark_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"), benchmark, 3, most_bytes=most_bytes)
    for r in found.collect():
        text = docs[r["doc_id"]] or ""
        n_words, n_hit, ids = benchmark_hits(text, items, 3)
        assert (r["n_words"], sum(p["end_word"] - p["first_word"] for p in r["passages"]), r["items"]) == (n_words, n_hit, ids)
        for p in r["passages"]:
            assert len(re.findall(WORD, lowered(text[p["start"]:p["end"]]))) == p["end_word"] - p["first_word"]


@pytest.mark.parametrize("most_bytes", [2_000_000, 10])
def test_passages_of_items_without_an_id_count(spark, most_bytes):
    benchmark = spark.createDataFrame([(None, "the lazy dog"), (None, "a cat sat"), ("5", "lazy dog sleeps")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "See the lazy dog sleeps."), (2, "A cat sat"), (3, "A dog")], "doc_id int, text string")
    found = decontaminate.with_benchmark_passages(docs, benchmark, 3, most_bytes=most_bytes)
    assert {r["doc_id"]: ([(p["first_word"], p["end_word"]) for p in r["passages"]], r["items"]) for r in found.collect()} == {
        1: ([(1, 5)], ["5"]), 2: ([(0, 3)], []), 3: ([], [])}


def test_toxicity_on_held_out_documents(spark, small_tables):
    folder = os.path.join(os.path.dirname(small_tables), "sf0.1")
    scores = jobs.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in scores.filter("held_out").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.03 * counts[0, 0]


def test_toxicity_of_joined_and_misspelled_texts():
    """Insults and neutral words made up for the test."""
    draw = random.Random(5)
    neutral = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(300)]

    def text(n, *more):
        return " ".join(draw.sample([*draw.choices(neutral, k=n), *more], n + len(more))).encode()

    clean, toxic = [text(60) for _ in range(300)], [text(60, *draw.sample(["wretchling", "snotgoblin", "mudbrained"], 2)) for _ in range(60)]
    model = toxicity.fit(clean + toxic, [0] * 300 + [1] * 60)
    assert model.score(text(60, "wretchlingg", "sn0tgoblin")) > 0.5 > model.score(text(60))
    assert model.score(b" ".join(clean)) < 0.5 < model.score(b" ".join(toxic))
    mixed = clean[0] + b" snotgoblin"
    weights = [np.mean([model.weights[g] for g in toxicity.ngrams(w)]) for w in mixed.split()]  # every word counts alike
    assert model.score(mixed) == pytest.approx(1 / (1 + np.exp(-np.mean(weights) - model.bias)))


def test_toxicity_without_labels_is_low(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(odd_documents, toxicity.train_toxicity_model(odd_documents, none))
    assert scored.filter("toxicity < 0.5").count() == odd_documents.count()


def test_scans_keep_every_odd_row(spark, odd_documents, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    scans = [
        licences.with_licences(odd_documents, licences.PHRASES), pii.with_personal_data(odd_documents),
        quality.with_quality(odd_documents, quality.train_line_model(odd_documents, labels)),
        decontaminate.with_benchmark_passages(odd_documents, benchmark, 10),
        *([tokens.with_token_counts(odd_documents, TOKENIZER, 10)] if os.path.exists(TOKENIZER) else [])]
    for scan in scans:
        assert scan.count() == 12
        assert len(set(scan.columns)) == len(scan.columns) and {"labels", "source"} <= set(scan.columns)
        assert scan.limit(0).union(scan.filter(F.lit(False))).count() == 0
        assert len(scan.collect()) == 12
