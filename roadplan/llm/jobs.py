"""The operators applied to the tables of a data folder: `documents` (doc_id, text,
lang, source), `pages` (page_id, url), `benchmark` (item_id, text) and `labels`
(doc_id, quality, toxic). Each job reads its whole tables and returns one row
per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplan.llm import decontaminate, divergence, filter_audit, licences, mixing, pieces, pii, quality, sharding, simhash, tokens, toxicity, urls
from roadplan.session import materialise
from roadplan.sources.tables import read_table

CONTEXT_LENGTH = 1024  # tokens
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
BENCHMARK_WINDOW = 10  # words
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5  # of all words
MOST_REPEATS = 2
SHARDS = 24
SHINGLE_WORDS, LINKED_BITS = 3, 2


def word_count(text: str = "text"):
    """Words between white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Size and number of tokens of every document, and whether it exceeds the context."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.with_token_counts(docs, path, CONTEXT_LENGTH).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes. `n_base`, `first_word`,
    `last_word` and `base_labels` cover the short phrases, `labels` and `score` all
    notices but those that a quoted licence text has for another licence. `score` is
    the best match of a licence: the share of its text or notice that is there, 1 if
    the file only names it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    notices = licences.PHRASES + licences.NOTICES
    own = F.filter("licences", lambda h: ~h["inside"] | (h["notice"] < len(licences.PHRASES)))
    found = licences.with_licences(docs, notices).withColumn("own", own)
    texts = F.filter("own", lambda h: h["notice"].isin([i for i, n in enumerate(notices) if n.key]))
    base = F.filter("licences", lambda h: h["notice"] < len(licences.PHRASES))

    def labels(hits):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")

    quoted = found.withColumns({"base": base, "quoted": F.array_distinct(F.transform(texts, lambda h: h["label"])), "texts": texts})
    named = F.filter("own", lambda h: ~F.array_contains("quoted", h["label"]))
    return quoted.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda h: h["word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda h: h["word"])).alias("last_word"),
        labels("base").alias("base_labels"), labels("own").alias("labels"),
        F.coalesce(F.array_max(F.transform(F.concat("texts", named), lambda h: h["share"])), F.lit(0.0)).alias("score"))


def url_verdicts(spark: SparkSession, data_dir: str, blocked: DataFrame | None = None) -> DataFrame:
    """Whether every page's url is allowed or blocked: by the site rules, else by the
    list `blocked` (column `url`). Without a list, sites with unwanted words in their
    names are blocked."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = urls.with_listed(urls.with_verdicts(pages, rules), urls.unwanted_sites(pages) if blocked is None else blocked)
    verdict = F.when(F.col("rule").isNull() & F.col("listed"), "block").otherwise(F.col("verdict"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in every document and where it stands. `base_sha256`
    is a digest of the e-mail, ip, card and phone spans, `spans` lists all kinds."""
    found = pii.with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ["email", "ip", "card", "phone"]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind):
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number_of, base),
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_line_model(docs, read_table(spark, data_dir, "labels"))
    return quality.with_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW)
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["first_word"])
    return found.withColumn("n_hit", n_hit).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document, repeats counted."""
    docs = materialise(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", "text").alias("key")))
    mixed = mixing.with_mix(docs, F.col("size"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS, key=("key",))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train_toxicity_model(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in it of every document, and its shard if there were one more."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    grown = docs.withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), SHARDS + 1))
    return sharding.with_shards(grown, SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(docs, SHINGLE_WORDS, LINKED_BITS).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def piece_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's pieces, and a digest of the text that
    they decode to."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.with_piece_ids(docs, path).drop("text")
    return pieces.with_decoded_text(encoded, path).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of every source lie from those of the other sources of its
    language, and the terms that set it apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from every source in every order, and how many
    good and toxic documents go with it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.filter_interactions(filter_audit.with_failures(docs).join(labels, "doc_id", "left"))
