"""Find credentials in texts: known formats, and strings that look randomly generated.

Known formats are assignments to names such as ``password``, access keys and
long hexadecimal strings. Beyond them, every long unbroken string is tested for
randomness. Its encoding is inferred (digits, hexadecimal, base 32, base 36 or
base 64), and three tests look at it as a sequence of numbers: chi-squared for
the uniform use of the alphabet, the runs test for values above and below the
middle, and lag-one serial correlation. Written words fail these tests.

Whether a string counts as written is decided per length class with the
Benjamini-Hochberg rule over the whole corpus, so that of all strings cleared
as written at most ``FALSE_CLEARANCE`` are expected to be random after all. The
others are reported as ``random``.

Everything runs as column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.spans import clear_of, joined, labelled, with_matches
from tidemart.llm.tables import stored

FALSE_CLEARANCE = 0.05
_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
PATTERNS = {
    "assign": _NAME + "[A-Za-z0-9+/_.=-]++",
    "access": "AKIA[A-Z0-9]{14,}+",
    "hex": "[0-9a-f]{16,}+",
    "random": "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}+",
}
KNOWN = ("assign", "access", "hex")

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Name, what all characters must be, the alphabet in the order of its values.
ENCODINGS = (
    ("digits", "[0-9]*", _DIGITS),
    ("hex", "[0-9a-f]*", _DIGITS + "abcdef"),
    ("HEX", "[0-9A-F]*", _DIGITS + "ABCDEF"),
    ("base32", "[a-z2-7]*", _LOWER + "234567"),
    ("BASE32", "[A-Z2-7]*", _UPPER + "234567"),
    ("base36", "[0-9a-z]*", _DIGITS + _LOWER),
    ("BASE36", "[0-9A-Z]*", _DIGITS + _UPPER),
    ("base64", "[A-Za-z0-9+/]*", _UPPER + _LOWER + _DIGITS + "+/"),
)
MOST_EVIDENCE = 30.0
STEPS = 20  # evidence is counted in steps of 1/20 of a power of ten


def _tail(z: Column) -> Column:
    """Two-sided normal tail, by the logistic approximation."""
    return 2 / (1 + F.exp(1.702 * F.least(F.abs(z), F.lit(100.0))))


def _against_random(string: Column) -> Column:
    """-log10 of the combined p-value of the three tests, given that ``string`` is random."""
    value = F.translate(F.rtrim(string, F.lit("=")), "-_", "+/")
    pick = lambda n: F.coalesce(*(F.when(value.rlike(f"^{form}$"), F.lit(p)) for p, (_, form, _) in zip(n, ENCODINGS)))
    alphabet = pick([a for _, _, a in ENCODINGS])
    halves = F.coalesce(*(
        F.when(value.rlike(f"^{form}$"), F.translate(value, a, "L" * (len(a) // 2) + "H" * (len(a) // 2))) for _, form, a in ENCODINGS
    ))
    return F.transform(
        F.array(F.struct(value.alias("v"), alphabet.alias("a"), halves.alias("h"))), lambda x: _evidence(x["v"], x["a"], x["h"])
    )[0]


def _evidence(value: Column, alphabet: Column, halves: Column) -> Column:
    n, k = F.length(value).cast("double"), F.length(alphabet).cast("double")
    characters = F.regexp_extract_all(value, F.lit("."), F.lit(0))
    squares = F.aggregate(
        F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2))
    )
    df = k - 1
    spread = 2 / (9 * df)
    uniformity = (F.pow((k / n * squares - n) / df, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)

    low = F.length(F.replace(halves, F.lit("H"), F.lit(""))).cast("double")
    runs = F.regexp_count(halves, F.lit("L(?=H)|H(?=L)")) + 1
    expected = 2 * low * (n - low) / n + 1
    deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))

    codes = F.transform(characters, lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    power = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c * c)
    size = F.length(value)
    products = F.zip_with(F.slice(codes, 1, size - 1), F.slice(codes, 2, size - 1), lambda a, b: a * b)
    serial = F.aggregate(products, F.lit(0.0), lambda total, c: total + c) / F.greatest(power, F.lit(1.0)) * F.sqrt(n)

    # Only uneven use of the alphabet speaks against a random string, not overly even use.
    p_uniform = F.when(uniformity > 0, _tail(uniformity)).otherwise(1.0)
    half = -(F.log(p_uniform) + F.log(_tail((runs - expected) / deviation)) + F.log(_tail(serial)))
    # Fisher: twice the sum of -log p has a chi-squared distribution with six degrees of freedom.
    return F.least((half - F.log(1 + half + half * half / 2)) / math.log(10), F.lit(MOST_EVIDENCE))


def _length_class(size: Column) -> Column:
    """Doubling classes: 20-39 characters, 40-79, and so on."""
    return F.floor(F.log2(size / 20)).cast("int")


def _cleared_from(counts: list[tuple[int, int, int]], level: float) -> dict[int, int]:
    """Per length class, the evidence step from which strings count as written (Benjamini-Hochberg)."""
    out = {}
    for group in {c for c, _, _ in counts}:
        own = sorted(((step, n) for c, step, n in counts if c == group), reverse=True)
        total, so_far = sum(n for _, n in own), 0
        for step, n in own:
            so_far += n
            if 10 ** (-step / STEPS) * total <= level * so_far:
                out[group] = step
    return out


def scan(docs: DataFrame, level: float = FALSE_CLEARANCE) -> DataFrame:
    """Secrets of each text: doc_id, and the labelled spans ``assign``, ``access``, ``hex`` and ``random``.

    One row per row of ``docs``; a null text counts as empty. Random strings
    that overlap a known format are not reported again.
    """
    found = with_matches(docs.select("doc_id", "text"), PATTERNS)
    is_long = lambda s: F.length(F.regexp_replace(s["match"], "^" + _NAME, "")) >= 12
    found = found.withColumn("assign", F.filter("assign", is_long))
    taken = F.concat(*KNOWN)
    tested = F.transform(
        clear_of(F.col("random"), taken),
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), _length_class(s["end"] - s["start"]).alias("class"),
            F.floor(_against_random(s["match"]) * STEPS).cast("int").alias("step"),
        ),
    )
    known = [labelled(kind, rank, F.col(kind)).alias(kind) for rank, kind in enumerate(KNOWN)]
    found = stored(found.select("doc_id", *known, tested.alias("tested")), "secrets")
    counts = found.select(F.explode("tested").alias("t")).groupBy("t.class", "t.step").count()
    cleared = _cleared_from([tuple(r) for r in counts.collect()], level)  # a few classes times a few hundred steps
    limits = F.create_map(*(F.lit(x) for pair in cleared.items() for x in pair)) if cleared else F.lit(None).cast("map<int,int>")
    random = F.filter("tested", lambda s: s["step"] < F.coalesce(limits[s["class"]], F.lit(1 << 30)))
    return found.select("doc_id", *KNOWN, labelled("random", len(KNOWN), random).alias("random"))


def report(docs: DataFrame) -> DataFrame:
    """Counts and positions of secrets per document.

    ``base_sha256`` is the digest of the known formats' spans, ``spans`` lists
    all of them, both as ``kind:start:end`` by start and then kind.
    """
    known = F.sort_array(F.concat(*KNOWN))
    return scan(docs).select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KNOWN),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.sort_array(F.concat(*KNOWN, "random"))).alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )
