"""Finding pattern matches with their positions, as column expressions.

A span is a struct of start and end (code points, end exclusive), the matched
text and up to ``BEFORE`` characters between the previous match and this one.
Members of a list, with no words but "and" or "or" between them, all have the
characters in front of the first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,match:string,before:string>>"
BEFORE = 40
# Long arrays are worked on in pieces, since each step of an aggregation copies what it has gathered.
PIECE = 128
_IN_LIST = r"^[^\p{L}.!?]*(?:(?i:and|or|und|oder|et|ou|y|o)(?!\p{L})[^\p{L}.!?]*)?$"


def with_matches(docs: DataFrame, patterns: dict[str, str], text: str = "text") -> DataFrame:
    """Add, per name, the leftmost non-overlapping matches of its pattern in ``text``.

    The text is split at the matches; the lengths of the parts and of the
    matches add up to positions. A null text has no matches.
    """
    found = {f"_found_{k}": F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(p), F.lit(0)) for k, p in patterns.items()}
    docs = docs.withColumns(found)
    docs = docs.withColumns({f"_parts_{k}": F.when(F.size(f"_found_{k}") > 0, F.split(text, p, -1)) for k, p in patterns.items()})
    docs = docs.withColumns({k: _positions(F.col(f"_parts_{k}"), F.col(f"_found_{k}")) for k in patterns})
    return docs.drop(*(f"_{kind}_{k}" for kind in ("found", "parts") for k in patterns))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pieces(items: Column) -> Column:
    """The array cut into arrays of PIECE items."""
    whole = lambda all_items: F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_items) - 1, F.lit(0)) / PIECE).cast("int")), lambda k: F.slice(all_items, k * PIECE + 1, PIECE))
    return with_value(items, whole)


def _positions(parts: Column, found: Column) -> Column:
    nothing = F.array().cast(SPANS)

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["part"])
        end = start + F.length(pair["match"])
        in_list = (done["at"] > 0) & (F.length(pair["part"]) < BEFORE) & pair["part"].rlike(_IN_LIST)
        before = F.when(in_list, done["before"]).otherwise(F.substring(pair["part"], -BEFORE, BEFORE))
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"), before.alias("before"))
        more = F.struct(end.alias("at"), before.alias("before"), F.concat(done["spans"], F.array(span)).alias("spans"))
        return F.when(pair["match"].isNull(), done).otherwise(more)

    def piece(done: Column, pairs: Column) -> Column:
        begin = F.struct(done["at"].alias("at"), done["before"].alias("before"), nothing.alias("spans"))
        add = lambda own: F.struct(own["at"].alias("at"), own["before"].alias("before"), F.concat(done["spans"], F.array(own["spans"])).alias("spans"))
        return with_value(F.aggregate(pairs, begin, step), add)

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{SPANS}>").alias("spans"))
    pairs = F.arrays_zip(parts.alias("part"), found.alias("match"))
    return F.coalesce(F.aggregate(pieces(pairs), begin, piece, lambda done: F.flatten(done["spans"])), nothing)


def labelled(kind: str, rank: int, spans: Column) -> Column:
    """Spans as (start, rank, end, label), label being ``kind:start:end``; their natural order is by start, then rank."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("label"),
        ),
    )


def joined(spans: Column) -> Column:
    """The labels of labelled spans, joined by commas in their given order."""
    return F.array_join(F.transform(spans, lambda s: s["label"]), ",")


def clear_of(spans: Column, taken: Column) -> Column:
    """The spans that overlap none of ``taken``. Those are sorted and cut into pieces, of which few are looked into for each span."""
    reach = lambda some: F.struct(F.array_min(F.transform(some, lambda t: t["start"])).alias("low"), F.array_max(F.transform(some, lambda t: t["end"])).alias("high"), some.alias("spans"))
    meets = lambda s, t: (t["start"] < s["end"]) & (s["start"] < t["end"])
    hit = lambda s, near: (near["low"] < s["end"]) & (s["start"] < near["high"]) & F.exists(near["spans"], lambda t: meets(s, t))
    near = F.transform(pieces(F.sort_array(taken)), reach)
    return with_value(near, lambda all_near: F.filter(spans, lambda s: ~F.coalesce(F.exists(all_near, lambda n: hit(s, n)), F.lit(False))))
