r"""Secret scan: known patterns, and strings that look random by a battery of statistical tests.

Patterns find three kinds of span: ``assign`` (a secret-like name given a value of 12 or more
characters), ``access`` (access keys that start with AKIA) and ``hex`` (16 or more hex digits).

Every other string of 20 or more key characters whose encoding can be inferred is tested for
randomness: chi-squared uniformity over the encoding's alphabet, a runs test of its upper and
lower half, and the serial correlation of neighbours. Fisher's method joins the three p-values.
Random strings have uniform p-values and ordinary ones small ones, so in each group of equal
encoding and similar length, the values above one half tell how many strings are random. The
group's cut is the smallest p-value from which on at most ``max_false_share`` of the strings are
ordinary; a group in which no cut reaches that gives no spans. So short strings, on which the
tests have little power, need stronger evidence than long ones.

Positions count code points from 0; the end is exclusive. A null text has no spans. All work is
done by built-in functions in the tasks that read the texts; nothing but counts is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import keep

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

KINDS = ["assign", "access", "hex", "random"]
SPAN = "struct<start:int,rank:int,end:int>"

# Encodings in the order they are tried: a pattern that the string without padding must match,
# and the alphabet in order.
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [
    ("hex", r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", LOWER.upper() + "234567"),
    ("base36", r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", DIGITS + LOWER),
    ("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+$", LOWER.upper() + LOWER + DIGITS + "+/"),
]

BINS = 50
MAX_FALSE_SHARE = 0.05


def match_positions(text: Column, pattern: str) -> Column:
    """Each match of ``pattern``, leftmost and not overlapping: ``start, end, match``."""
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        found = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    positions = F.aggregate(pairs, start, step, lambda done: done["found"])
    nothing = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.when(F.rlike(text, F.lit(pattern)), positions).otherwise(nothing)


def _spans(matches: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind))
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end")))


def normal_tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution, to about three digits."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.070565992 * z * z * z))


def randomness(token: Column, alphabet: str) -> Column:
    """P-value of the three tests together; near 0 for strings that are not random."""
    size = len(alphabet)
    n = F.length(token).cast("double")
    chars = F.filter(F.split(token, ""), lambda c: c != "")
    codes = F.transform(chars, lambda c: F.instr(F.lit(alphabet), c) - F.lit(1 + (size - 1) / 2))
    squares = F.aggregate(
        F.array_distinct(chars), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))
    )
    freedom = size - 1
    spread = 2 / (9 * freedom)
    chi = F.greatest(squares * size / n - n, F.lit(0.0))
    uniform = normal_tail((F.pow(chi / freedom, F.lit(1 / 3)) - (1 - spread)) / spread**0.5)

    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0))
    runs = 2 * normal_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    product = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"])
    serial = 2 * normal_tail(F.abs(product) / ((size**2 - 1) / 12) / F.sqrt(n - 1))

    half = -(F.log(F.greatest(uniform, F.lit(1e-9))) + F.log(F.greatest(runs, F.lit(1e-9))) + F.log(F.greatest(serial, F.lit(1e-9))))
    return F.exp(-half) * (1 + half + half * half / 2)


def _tested(candidate: Column) -> Column:
    """A candidate's position, group (encoding and length) and p-value; null without encoding."""
    token = F.translate(F.rtrim(candidate["match"], F.lit("=")), "-_", "+/")
    octave = F.least(F.floor(F.log2(F.length(token).cast("double"))), F.lit(12)).cast("string")

    def as_encoding(name: str, alphabet: str) -> Column:
        return F.struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            F.concat(F.lit(name + ":"), octave).alias("group"),
            randomness(token, alphabet).alias("p"),
        )

    out = F
    for name, pattern, alphabet in ENCODINGS:
        out = out.when(F.rlike(token, F.lit(pattern)), as_encoding(name, alphabet))
    return out


def random_cuts(p_values: DataFrame, max_false_share: float = MAX_FALSE_SHARE) -> dict[str, float]:
    """For each group with a usable cut, the p-value from which on its strings count as random.

    Takes ``group, p`` of all strings. They are counted in ``BINS`` bins by group first, and there
    are at most 13 lengths of each encoding, so the driver gets a table of fixed size.
    """
    bin_of = F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).cast("int")
    counts: dict[str, list[int]] = {}
    for row in p_values.groupBy("group", bin_of.alias("bin")).count().collect():
        counts.setdefault(row["group"], [0] * BINS)[row["bin"]] = row["count"]
    cuts = {}
    for group, bins in counts.items():
        random_strings = 2 * sum(bins[BINS // 2 :])
        for low in range(BINS // 2):
            above = sum(bins[low:])
            ordinary = above - random_strings * (1 - low / BINS)
            if above and ordinary <= max_false_share * above:
                cuts[group] = low / BINS
                break
    return cuts


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_false_share: float = MAX_FALSE_SHARE) -> DataFrame:
    """One row per document: ``id, base, random``, both arrays of ``start, rank, end``.

    ``rank`` is the kind's place in ``KINDS``. ``random`` has only spans that touch no base span.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = match_positions(text, ASSIGN)
    values = F.filter(matches, lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= ASSIGN_VALUE)
    base = F.array_sort(
        F.concat(_spans(values, "assign"), _spans(match_positions(text, ACCESS), "access"), _spans(match_positions(text, HEX), "hex"))
    )
    tested = F.filter(F.transform(match_positions(text, CANDIDATE), _tested), lambda c: c.isNotNull())
    scanned = keep(docs.select(F.col(id_col).alias("id"), base.cast(f"array<{SPAN}>").alias("base"), tested.alias("tested")), "secrets")
    cuts = random_cuts(scanned.select(F.inline("tested")).select("group", "p"), max_false_share)

    def is_random(c: Column) -> Column:
        apart = ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        passed = F.lit(False)
        for group, cut in sorted(cuts.items()):
            passed = passed | ((c["group"] == group) & (c["p"] >= cut))
        return passed & apart

    return scanned.select("id", "base", _spans(F.filter("tested", is_random), "random").cast(f"array<{SPAN}>").alias("random"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then kind."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")
