"""Find personal data in texts: known formats, and identifiers found through their contexts.

Known formats are e-mail addresses, IP addresses, payment cards and phone
numbers. They seed a bootstrap: the words in front of a known entity form
lexical patterns, such as "account number" and "number". Patterns and identifier-like strings
(letters, digits and hyphens, at least five digits) make a graph that is scored
in rounds: a pattern is as good as the share of its instances that are known, an
instance as good as its best pattern. An unknown instance passes on only part of
its score, so scores settle, and a few known instances can't carry a pattern of
many others. Strings that then reach ``LEAST_SCORE`` are reported as ``id``.

Everything runs as column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.spans import SPANS, clear_of, joined, labelled, pieces, with_matches, with_value
from tidemart.llm.tables import stored

# A match can only begin where a run of its characters begins or the last match ended; saying so keeps long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "id": r"(?<![A-Za-z0-9-])(?=[A-Za-z-]*+[0-9])[A-Za-z0-9-]{6,}+",
}
KNOWN = ("email", "ip", "card", "phone")
LEAST_SCORE = 0.75
PASSED_ON = 0.8
SETTLED = 0.005
LEAST_INSTANCES = 3
MASK = "[personal data]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits carries a valid check digit."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substr(digits, F.length(digits) + 1 - k, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(k % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


_VALID = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: s["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda s: F.when(F.length(_digits(s["match"])).between(13, 19), _luhn(_digits(s["match"]))).otherwise(False),
    "phone": lambda s: F.length(_digits(s["match"])).between(9, 15),
}


def _contexts(before: Column) -> Column:
    """The last two words of the text in front, if there are two, and the last one by its letters alone; in lower case."""
    two = F.regexp_replace(F.regexp_extract(F.lower(before), r"(?:^|\s)(\S+\s+\S+)\s*+$", 1), r"\s+", " ")
    one = F.regexp_extract(F.lower(before), r"(\p{L}++)\P{L}*+$", 1)
    return F.array_distinct(F.filter(F.array(two, one), lambda words: words != ""))


def _discovered(edges: DataFrame) -> DataFrame:
    """Values whose patterns mostly hold known entities. ``edges``: pattern, value, known.

    Scores only grow, by less each round; the rounds end when none grows by more than ``SETTLED``.
    """
    edges = stored(edges.groupBy("pattern", "value").agg(F.max("known").alias("known")), "pattern-instances")
    scored = edges.withColumn("score", F.lit(0.0))
    while True:
        share = F.sum(F.when(F.col("known"), 1.0).otherwise(PASSED_ON * F.col("score"))) / (F.count("*") + 1)
        patterns = scored.groupBy("pattern").agg(share.alias("trust"), F.count("*").alias("n"))
        patterns = stored(patterns.where((F.col("n") >= LEAST_INSTANCES) & (F.col("trust") > 0)).drop("n"), "pattern-trust")
        values = scored.where("not known").join(patterns, "pattern").groupBy("value")
        values = stored(values.agg(F.max("trust").alias("trust"), F.max("score").alias("before")), "instance-trust")
        if (values.agg(F.max(F.col("trust") - F.col("before"))).first()[0] or 0) <= SETTLED:
            return values.where(F.col("trust") >= LEAST_SCORE).select("value")
        scored = edges.join(values.drop("before"), "value", "left").withColumn("score", F.coalesce("trust", F.lit(0.0))).drop("trust")


def scan(docs: DataFrame) -> DataFrame:
    """Personal data of each text: doc_id and the labelled spans ``email``, ``ip``, ``card``, ``phone`` and ``id``.

    One row per row of ``docs``; a null text counts as empty. Identifiers that
    overlap a known format are not reported again.
    """
    found = with_matches(docs.select("doc_id", "text"), PATTERNS)
    found = found.withColumns({kind: F.filter(kind, valid) for kind, valid in _VALID.items()})
    enough = F.filter("id", lambda s: F.length(_digits(s["match"])) >= 5)
    found = found.withColumn("id", clear_of(enough, F.concat(*KNOWN)))
    found = stored(found.drop("text").withColumn("row", F.monotonically_increasing_id()), "personal-data")

    def instances(spans: Column, known: bool) -> DataFrame:
        rows = found.select("row", F.explode(spans).alias("s"))
        return rows.select("row", "s", _contexts(F.col("s.before")).alias("patterns"), F.col("s.match").alias("value"), F.lit(known).alias("known"))

    unknown = instances(F.col("id"), False)
    edges = instances(F.concat(*KNOWN), True).unionByName(unknown)
    new = stored(_discovered(edges.select(F.explode("patterns").alias("pattern"), "value", "known")), "discovered")
    new = unknown.join(new, "value").groupBy("row").agg(F.collect_list("s").alias("new"))
    found = found.drop("id").join(new, "row", "left").withColumn("id", F.coalesce("new", F.array().cast(SPANS)))
    kinds = enumerate((*KNOWN, "id"))
    return found.select("doc_id", *(F.sort_array(labelled(kind, rank, F.col(kind))).alias(kind) for rank, kind in kinds))


def _masked_stretch(text: Column, offset: Column, spans: Column) -> Column:
    """``text``, which starts at ``offset``, with a mark in place of each run of overlapping spans."""

    def step(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] - offset + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.concat(gap, F.lit(MASK))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], mark).alias("text"))

    return F.aggregate(spans, F.struct(offset.alias("at"), F.lit("").alias("text")), step, lambda done: done["text"])


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with ``[personal data]`` in place of each span found, and n_chars, if there is one, counted anew.

    Texts without personal data stay as they are. Whole rows go through the
    scan, so each is masked at its own positions, whatever its doc_id.
    """
    found = scan(docs.select(F.struct("*").alias("doc_id"), "text"))
    found = found.select("doc_id.*", F.sort_array(F.concat(*KNOWN, "id")).alias("_spans"))

    # The text is cut where pieces of spans begin, so that positions are counted in short stretches.
    def piece(done: Column, spans: Column) -> Column:
        last = F.greatest(done["at"], F.array_max(F.transform(spans, lambda s: s["end"])))
        stretch = F.substr(F.col("text"), done["at"] + 1, last - done["at"])
        return with_value(F.struct(last.alias("last"), stretch.alias("stretch")), lambda own: F.struct(
            own["last"].alias("at"), F.concat(done["texts"], F.array(_masked_stretch(own["stretch"], done["at"], spans))).alias("texts")
        ))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("texts"))
    rest = lambda done: F.concat(F.array_join(done["texts"], ""), F.substr(F.col("text"), done["at"] + 1))
    whole = F.aggregate(pieces(F.col("_spans")), begin, piece, rest)
    none = F.size("_spans") == 0
    found = found.withColumn("_masked", F.when(none, F.col("text")).otherwise(whole))
    new = {"text": F.col("_masked")}
    if "n_chars" in docs.columns:
        count = F.length("_masked").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(none, F.col("n_chars")).otherwise(count)
    return found.select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))


def report(docs: DataFrame) -> DataFrame:
    """Counts and positions of personal data per document.

    ``base_sha256`` is the digest of the known formats' spans, ``spans`` lists
    all of them, both as ``kind:start:end`` by kind and then start.
    """
    return scan(docs).select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KNOWN),
        F.sha2(joined(F.concat(*KNOWN)), 256).alias("base_sha256"),
        joined(F.concat(*KNOWN, "id")).alias("spans"),
        F.size("id").cast("long").alias("n_id"),
    )
