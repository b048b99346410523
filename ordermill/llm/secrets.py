"""Secrets in texts: known forms, and strings that pass for random.

Assigned values, access keys and long hexadecimal runs are found by their form.
Other long strings of letters and digits go through tests of randomness for the
encoding they seem to have: chi-squared uniformity of the alphabet, the runs
test, and serial correlation. A string counts as a secret unless it is shown not
to be random. As short strings are harder to tell, that decision is taken among
strings of like length, with the shares of wrongly dismissed and of wrongly
reported strings controlled.

Everything is a column expression over one scan of the texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.corpus import checkpointed, named, read_corpus

#: The forms in the order in which spans with one start are listed.
ASSIGN = "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
MIN_ASSIGNED = 6
#: Matches of the other two forms are whole runs of their characters, so their least length can stand in the pattern.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}={0,2}"
#: Stretches that hold an assigned value, or else candidates. The first form takes in what leads up to the assignment.
SCAN = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]*?(?:{ASSIGN})|{CANDIDATE}"
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings from the narrowest alphabet to the widest. A string that fits none, such as a path with hyphens, isn't random.
ALPHABETS = {
    "^[0-9]+$": _DIGITS,
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[a-z]+$": _LOWER,
    "^[A-Z]+$": _UPPER,
    "^[A-Za-z]+$": _UPPER + _LOWER,
    "^[A-Z2-7]+$": _UPPER + "234567",
    "^[0-9a-z]+$": _DIGITS + _LOWER,
    "^[A-Za-z0-9]+$": _UPPER + _LOWER + _DIGITS,
    "^[A-Za-z0-9_-]+$": _UPPER + _LOWER + _DIGITS + "-_",
    "^[A-Za-z0-9+/]+$": _UPPER + _LOWER + _DIGITS + "+/",
}
#: Cells for the uniformity test of short strings. Words keep to the letters that are common in European languages.
CELLS = ("aeio", "dlnrst", "bcfghjkmpquvwxyz", "AEIO", "DLNRST", "BCFGHJKMPQUVWXYZ", _DIGITS, "+/-_")
#: Share of the dismissed strings that may be random after all.
FALSE_DISMISSALS = 0.01
#: Share of the reported strings that may be ordinary after all.
FALSE_REPORTS = 0.05
#: P-values are counted in bins of this many to a power of ten.
BINS = 20

#: Matches whose places are added up at a time.
GROUP = 256
_SPAN = "array<struct<kind: string, start: int, end: int, found: string>>"


def spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right, in code points. What lies between the matches gives their places."""

    def placed(matches: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), lambda gap: F.length(gap))
        pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), F.length(match).alias("size")))
        # The ends add up match by match, in groups: one list of them all would be copied for each match.
        add = lambda ends, x: F.concat(ends, F.array(F.element_at(ends, -1) + x["gap"] + x["size"]))
        group = lambda ends, part: F.concat(ends, F.slice(F.aggregate(part, F.array(F.element_at(ends, -1)), add), 2, GROUP))
        firsts = F.sequence(F.lit(1), F.size(matches), F.lit(GROUP))
        grouped = named(pairs, lambda all_: F.transform(firsts, lambda first: F.slice(all_, first, GROUP)))
        ends = F.aggregate(grouped, F.array(F.lit(0)), group)
        span = lambda end, match: F.struct(F.lit(kind).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"), match.alias("found"))
        return F.zip_with(F.slice(ends, 2, F.size(matches)), matches, span).cast(_SPAN)

    return F.when(text.rlike(pattern), named(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(F.array().cast(_SPAN))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value is above z, to about three digits."""
    return 1 / (1 + F.exp(F.least(F.lit(600.0), 1.5976 * z + 0.070565 * z * z * z)))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def _cell_uniformity(string: Column, alphabet: Column) -> Column:
    """The chi-squared test of a string's letters in CELLS, as a p-value (by Wilson and Hilferty)."""
    within = lambda x, cell: (F.length(x) - F.length(F.translate(x, cell, ""))).cast("double")
    n, size = F.length(string).cast("double"), F.length(alphabet).cast("double")
    chi, cells = F.lit(0.0), F.lit(-1.0)
    for cell in CELLS:
        expected = n * within(alphabet, cell) / size
        chi += F.when(expected > 0, F.pow(within(string, cell) - expected, F.lit(2.0)) / expected).otherwise(0.0)
        cells += (expected > 0).cast("double")
    free = 2 / (9 * F.greatest(cells, F.lit(1.0)))
    upper = _upper_tail((F.cbrt(chi / F.greatest(cells, F.lit(1.0))) - (1 - free)) / F.sqrt(free))
    return F.when(cells > 0, upper).otherwise(1.0)


def randomness(string: Column) -> Column:
    """The smallest p-value of the tests, corrected for taking the smallest; low if the string isn't random."""
    plain = F.rtrim(string, F.lit("="))
    alphabet = F.lit(None).cast("string")
    for form, letters in reversed(ALPHABETS.items()):
        alphabet = F.when(plain.rlike(form), F.lit(letters)).otherwise(alphabet)

    def tests(x: Column) -> Column:
        codes, size = x["codes"], F.length(x["alphabet"]).cast("double")
        n = F.size(codes).cast("double")
        counts = F.transform(F.array_distinct(codes), lambda c: F.size(F.filter(codes, lambda d: d == c)).cast("double"))
        chi = _sum(F.transform(counts, lambda c: c * c)) * size / n - n
        uniform = _upper_tail((chi - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n))
        high = F.transform(codes, lambda c: (c > size / 2).cast("double"))
        following = lambda v: F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        ones = _sum(high)
        pairs = 2 * ones * (n - ones)
        runs = 1 + _sum(F.transform(following(high), lambda p: (p["a"] != p["b"]).cast("double")))
        spread = F.sqrt(F.greatest(pairs * (pairs - n) / (n * n * (n - 1)), F.lit(1e-9)))
        by_runs = 2 * _upper_tail(F.abs(runs - pairs / n - 1) / spread)
        mean = (size + 1) / 2
        serial = _sum(F.transform(following(codes), lambda p: (p["a"] - mean) * (p["b"] - mean))) / ((size * size - 1) / 12)
        smallest = F.least(uniform, _cell_uniformity(plain, x["alphabet"]), by_runs, 2 * _upper_tail(F.abs(serial) / F.sqrt(n - 1)))
        return F.when(x["alphabet"].isNull(), 0.0).otherwise(F.least(F.lit(1.0), 4 * smallest))

    coded = named(alphabet, lambda a: F.struct(a.alias("alphabet"), F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(a, c)).alias("codes")))
    return named(coded, tests)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` spans by form, and ``random`` spans by the tests; both are ``kind``, ``start``, ``end``, ``found``.

    Null and empty texts have no spans. Every row is judged by its own text, so
    repeated rows and null ids make no difference.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= MIN_ASSIGNED)
    # Candidates with a known form in them are known already, so that spans needn't be compared with each other.
    fresh = F.filter(spans(text, SCAN, "random"), lambda s: ~s["found"].rlike(f"{ASSIGN}|(?-i:{ACCESS}|{HEX})"))
    known = docs.select("doc_id", F.concat(assigned, spans(text, ACCESS, "access"), spans(text, HEX, "hex")).alias("known"), fresh.alias("fresh"))
    plain = lambda s: s["found"].rlike("^([a-z]+|[A-Z]+)$").alias("plain")
    tested = F.transform("fresh", lambda s: F.struct(s.alias("span"), randomness(s["found"]).alias("p"), F.floor(F.log2(s["end"] - s["start"])).alias("size"), plain(s)))
    found = checkpointed(known.select("doc_id", "known", tested.alias("tested")))
    limits = dismissal_limits(found.select(F.explode("tested").alias("t")).select("t.p", "t.size", "t.plain"))
    taken = F.filter("tested", lambda t: ~_dismissed(t, limits))
    return found.select("doc_id", "known", F.transform(taken, lambda t: t["span"]).alias("random"))


def _dismissed(tested: Column, limits: dict[tuple[int, bool], int]) -> Column:
    out = F.lit(False)
    for (size, plain), limit in limits.items():
        out = F.when((tested["size"] == size) & (tested["plain"] == plain), _bin(tested["p"]) >= limit).otherwise(out)
    return out


def _bin(p: Column) -> Column:
    return F.floor(-BINS * F.log10(F.greatest(p, F.lit(1e-30))))


def dismissal_limits(tested: DataFrame) -> dict[tuple[int, bool], int]:
    """For each class of strings, the bin of p-values from which they are taken as not random.

    Classes are set by length, and by whether a string is ``plain``: letters of one
    case, as in long words. Two shares are controlled. Among the dismissed, few may
    be random (Benjamini-Hochberg). Among the reported, few may be ordinary: random
    strings spread evenly over the p-values, so those in the upper half, where
    ordinary ones hardly get, tell how many there can be; more than that, beyond
    chance, are wrong. Bins and classes are few whatever the number of strings.
    """
    group = Window.partitionBy("size", "plain")
    binned = tested.groupBy("size", "plain", _bin(F.col("p")).alias("bin")).count()
    p = F.pow(F.lit(10.0), -F.col("bin") / BINS)
    counted = binned.select(
        "size", "plain", "bin",
        F.sum("count").over(group.orderBy(F.desc("bin"))).alias("rank"),
        F.sum("count").over(group.orderBy("bin")).alias("reported"),
        F.sum("count").over(group).alias("all"),
        F.sum(F.when(F.col("bin") < BINS * math.log10(2), F.col("count")).otherwise(0)).over(group).alias("upper"),
    )
    wrong = F.col("reported") - 2 * F.col("upper")
    safe = p <= FALSE_DISMISSALS * F.col("rank") / F.col("all")
    too_many = wrong > FALSE_REPORTS * F.col("reported") + 3 * F.sqrt("reported")
    return {(r["size"], r.plain): r.limit for r in counted.where(safe | too_many).groupBy("size", "plain").agg(F.min("bin").alias("limit")).collect()}


def _listed(found: Column) -> Column:
    """Spans as text, by start and then in the order of the forms."""
    order = F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, ("assign", "access", "hex", "random"))), s["kind"]).alias("form"), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: s["text"]), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_corpus(spark, data_dir))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.concat("known", "random")).alias("spans"),
    )
