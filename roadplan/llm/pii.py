"""Personal data in texts, found with DataFrame functions only.

Regular expressions propose spans, validators confirm them (Luhn for cards,
mod 97 for bank accounts, ranges and digit counts for the others) and words next
to a span raise its score. The expressions never retry a run of characters from
its middle, so a megabyte of letters or digits costs one pass."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAR = 40  # characters before and after a span that count as its context
CONTEXT_BONUS = 0.2
SUMMED_AT_ONCE = 128


class Kind(NamedTuple):
    name: str
    pattern: str
    valid: Callable[[Column], Column]  # of the matched text
    score: float
    context: str  # words that raise the score
    least: float = 0.0  # spans that score less are dropped
    # If set, a match takes only so many characters and its value is group 1, which
    # looks ahead: the next match may start inside a value that turns out invalid.
    head: int = 0


def _digits(m: Column) -> Column:
    return F.regexp_replace(m, "[^0-9]", "")


def _is_card(m: Column) -> Column:
    return F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m))


def _is_iban(m: Column) -> Column:
    """The first four characters go last, letters count as 10 to 35, and the
    number leaves 1 when divided by 97."""
    plain = F.replace(m, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    return F.aggregate(
        F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0),
        lambda rest, c: F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97) == 1


# Characters of an account number by country, those that use one unregistered too.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(
    f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())

_YEAR, _MONTH, _DAY = "(?:19|20)[0-9]{2}", "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"

_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"), 0.5, r"\bip\b|address|host|server|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, "card|visa|credit|debit|paid|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(10, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_IBAN})(?![A-Za-z0-9]))[A-Z]{{2}}",
         _is_iban, 0.8, "iban|account|bank|transfer", least=0.5, head=2),
    # Most dates are no one's birthday: only those next to a word for it count.
    Kind("birth", rf"(?<![0-9./-])(?:{_YEAR}-{_MONTH}-{_DAY}|{_DAY}([./]){_MONTH}\1{_YEAR}|{_MONTH}/{_DAY}/{_YEAR})(?![0-9/-])",
         lambda m: F.lit(True), 0.4, r"\bborn\b|birth|\bdob\b", least=0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, not at every use inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_sums(numbers: Column) -> Column:
    """Sums of the first 0, 1, 2, ... of an array's numbers. A list that grows by one is
    copied each time, so short runs are summed first, then the runs' totals."""
    def grown(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda a, n: F.array_append(a, F.element_at(a, -1) + n))

    def joined(runs: Column) -> Column:
        totals = grown(F.transform(F.slice(runs, F.lit(1), F.size(runs) - 1), lambda r: F.element_at(r, -1)))
        # The last sum of a run is the first one of the next.
        return F.flatten(F.zip_with(runs, totals, lambda r, before: F.transform(
            F.slice(r, 1, SUMMED_AT_ONCE), lambda n: n + before)))

    starts = F.sequence(F.lit(1), F.size(numbers) + 1, F.lit(SUMMED_AT_ONCE))
    return _let(numbers, lambda all_: _let(F.transform(starts, lambda i: grown(F.slice(all_, i, SUMMED_AT_ONCE))), joined))


def _spans(found: Column, gaps: Column, order: int, kind: Kind) -> Column:
    """Confirmed spans of one kind. `gaps` are the pieces of the text around the
    matches `found`; the lengths of both give each match's place."""
    def taken(m: Column) -> Column:
        return F.lit(kind.head) if kind.head else F.length(m)

    ends = running_sums(F.zip_with(found, gaps, lambda m, gap: F.length(gap) + F.coalesce(taken(m), F.lit(0))))

    def span(m: Column, i: Column) -> Column:
        behind = F.substr(gaps[i + 1], F.length(m) - taken(m) + 1, F.lit(NEAR))
        near = F.lower(F.concat_ws(" ", F.right(gaps[i], F.lit(NEAR)), behind))
        return F.struct(
            m.alias("value"), F.length(gaps[i]).alias("after"),
            (kind.score + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)).alias("score"))

    placed = F.zip_with(F.transform(found, span), ends, lambda s, end: F.struct(
        (end + s["after"]).cast("long").alias("start"), F.lit(order).alias("order"),
        (end + s["after"] + F.length(s["value"])).cast("long").alias("end"),
        F.lit(kind.name).alias("kind"), s["value"].alias("value"), s["score"].alias("score")))
    return F.filter(placed, lambda s: s["value"].isNotNull() & kind.valid(s["value"]) & (s["score"] >= kind.least))


def with_personal_data(docs: DataFrame, kinds: list[Kind] = KINDS, text: str = "text") -> DataFrame:
    """`docs` with `personal_data`: spans of all kinds by start, then in the order
    of `kinds`, as structs of start, order (the kind's place in `kinds`), end
    (exclusive, both in code points), kind, value and score (0 to 1).

    Matches of a kind without `head` do not overlap; the leftmost counts, and one that
    fails its check is dropped without a second try. Null and empty texts have no spans."""
    names = [k.name for k in kinds]
    found = docs.withColumns({
        f"__found_{k.name}": F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(k.pattern), F.lit(int(k.head > 0)))
        for k in kinds})
    cut = found.withColumns({
        f"__gaps_{k.name}": F.when(F.size(f"__found_{k.name}") > 0, F.split(text, k.pattern, -1)) for k in kinds})
    spans = cut.withColumns({
        f"__spans_{k.name}": F.when(
            F.size(f"__found_{k.name}") > 0, _spans(F.col(f"__found_{k.name}"), F.col(f"__gaps_{k.name}"), i, k))
        for i, k in enumerate(kinds)})
    merged = F.array_sort(F.flatten(F.array_compact(F.array(*[f"__spans_{n}" for n in names]))))
    return spans.withColumn("personal_data", merged).drop(
        *[f"__{part}_{n}" for part in ("found", "gaps", "spans") for n in names])
