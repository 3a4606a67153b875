"""Allow and block lists of sites, url paths and single urls.

A rule is a host with a path prefix; it fits the host and its subdomains. Every
url could meet a rule under a few keys (parent hosts x listed prefix lengths). A
blocked Bloom filter of all listed keys, one 512-bit block read per key, drops
most of these keys where the url stands; those that pass are joined with the
list itself, which removes the filter's false positives. Lists of single urls work
the same way on canonical urls, so another spelling of a listed url is found too."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 8  # 64-bit words of a block; a key sets one bit in each
KEYS_PER_BLOCK = 32  # 16 bits a key: about 1 false positive in 1,000
MAX_BLOCKS = 1 << 20  # 64 MB; longer lists only raise the false positives

# Parameters that tell where a visitor came from, not which page it is.
VISIT_PARAMETERS = r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"

# Words in the host names of sites that sell, track or show what no corpus wants.
UNWANTED_WORDS = [
    "ads", "adult", "bet", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx",
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for urls without `://`."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    return F.xxhash64(key, F.lit(1))


def key_filter(keys: DataFrame, column: str, max_blocks: int = MAX_BLOCKS):
    """Blocked Bloom filter of a column: a function from a Column to a boolean
    Column that is true for every listed value and rarely for others. The filter
    has at most `max_blocks` blocks, whatever the length of the list."""
    blocks = min(max_blocks, max(1, math.ceil(keys.count() / KEYS_PER_BLOCK)))
    lanes = [F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(bits, {6 * i}) & 63 as int)))") for i in range(LANES)]
    rows = (
        keys.select(_block(F.col(column), blocks).alias("block"), _bits(F.col(column)).alias("bits"))
        .groupBy("block").agg(*lanes).toArrow()
    )
    table = np.zeros((blocks, LANES), np.uint64)
    table[rows.column(0).to_numpy()] = np.stack(
        [rows.column(i + 1).to_numpy().astype(np.int64).view(np.uint64) for i in range(LANES)], axis=1)
    shared = keys.sparkSession.sparkContext.broadcast(table)
    shifts = np.arange(0, 6 * LANES, 6, dtype=np.uint64)

    @F.arrow_udf("boolean")
    def listed(block: pa.Array, bits: pa.Array) -> pa.Array:
        places = (bits.to_numpy(zero_copy_only=False).view(np.uint64)[:, None] >> shifts) & np.uint64(63)
        return pa.array(((shared.value[block.to_numpy(zero_copy_only=False)] >> places) & np.uint64(1)).all(axis=1))

    return lambda key: listed(_block(key, blocks), _bits(key))


def with_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict`.

    `rules` has `host`, `path` and `verdict`; the longest fitting rule decides,
    among equally long ones the one with the longer host. Pages that no rule
    fits, such as those with a null or broken url, have a null rule and the
    `default` verdict. Of a rule listed twice the smaller verdict counts, so
    `allow` wins over `block`; rules with a null host or path are left out."""
    listed = (
        rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"))
        .agg(F.min("verdict").alias("verdict"))
    )
    # Labels and path lengths that occur among the rules: a few hundred at most,
    # as both are bounded by the length of a url.
    shapes = [
        (r["labels"], r["path_length"]) for r in rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
        .select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length")).distinct().collect()
    ]
    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = F.array_distinct(F.array(*[
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes]))
    possible = key_filter(listed, "rule")
    fitting = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(keys).alias("rule")).filter(possible(F.col("rule")))
        .join(listed, "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return (
        judged.drop("rule", "verdict").join(fitting, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )


def _addresses(url: Column) -> list[Column]:
    """The canonical url, the same without its query, and the site's front page."""
    host, path = url_parts(url)
    site = F.regexp_replace(F.regexp_replace(host, r"^.*@|\.*(:(80|443)?)?$", ""), r"^(www|m)\.(?=.*\.)", "")
    page = F.concat(site, F.regexp_replace(path, "/+$", ""))
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(VISIT_PARAMETERS))), "&")
    return [F.when(site != "", c) for c in (F.when(kept == "", page).otherwise(F.concat(page, F.lit("?"), kept)), page, site)]


def canonical_url(url: Column) -> Column:
    """One spelling for all urls of a page: without scheme, user, default port, `www.`
    or `m.`, closing slashes, fragment and visit parameters, the others in order.
    Null for null urls and those without a host."""
    return _addresses(url)[0]


def with_listed(pages: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """`pages` with the boolean `listed`: whether the column `url` of `listed` has the
    page's url in any spelling, the url without its query, or the front page of its
    site, which stands for the whole site. Null and broken urls are never listed, and
    those in the list are left out; repeated ones count once."""
    known = listed.select(canonical_url(F.col("url")).alias("address")).filter("address is not null").distinct()
    possible = key_filter(known, "address")
    found = (
        pages.select(F.col(url).alias("__found"), F.explode(F.array_distinct(F.array(*_addresses(F.col(url))))).alias("address"))
        .filter("address is not null").filter(possible(F.col("address")))
        .join(known, "address", "left_semi").select("__found").distinct()
    )
    return (
        pages.drop("listed").join(found, F.col(url) == F.col("__found"), "left")
        .withColumn("listed", F.col("__found").isNotNull()).drop("__found")
    )


def unwanted_sites(pages: DataFrame, words: list[str] = UNWANTED_WORDS, url: str = "url") -> DataFrame:
    """Front pages (`url`) of all sites among `pages` with one of `words` in their host name."""
    host, _ = url_parts(F.col(url))
    named = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words)))
    return pages.filter(named).select(F.concat(F.lit("http://"), host).alias("url")).distinct()
