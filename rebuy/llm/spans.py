"""Regular-expression matches with their positions, as plain column expressions.

Positions count code points and ends are exclusive. A text is cut at the matches;
the lengths of the pieces between them give the positions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def matches(text: Column, pattern: str, group: int = 0, before: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, value of ``group``, before); the
    pattern never matches an empty string. ``before`` holds up to so many code points in front of the
    match, reaching back to the start of the match before it at most."""
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    earlier = F.concat(F.array(F.lit("")), whole)
    found = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"), earlier.alias("earlier")), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("n"), m["value"].alias("value"),
        (F.right(F.concat(m["earlier"], m["gap"]), F.lit(before)) if before else F.lit("")).alias("before")))
    # The last gap ends the text. The one-element array computes the pieces once for all their uses.
    placed = F.transform(F.array(found), lambda pieces: with_places(F.slice(pieces, 1, F.size(pieces) - 1)))[0]
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPAN))


def with_places(pieces: Column) -> Column:
    """Spans of (gap, n, value, before) pieces by running sums. Adding to a list copies it, so the sums run within
    runs of about the root of the number of pieces, then over the runs."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + piece["n"]
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), piece["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def join(done: Column, run: Column) -> Column:
        moved = F.transform(run["found"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value"), s["before"].alias("before")))
        return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["found"], moved).alias("found"))

    def in_runs(all_pieces: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(all_pieces))), F.lit(1)).cast("int")
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_pieces), F.lit(1)), width)
        runs = F.transform(firsts, lambda first: F.aggregate(F.slice(all_pieces, first, width), empty, add))
        return F.aggregate(runs, empty, join, lambda done: done["found"])

    return F.transform(F.array(pieces), in_runs)[0]


def kind_spans(found: Column, kind: str) -> Column:
    """Spans marked with their kind."""
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"),
                                                 s["end"].alias("end"), s["value"].alias("value")))


def listing(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of (start, kind, end, ...) spans, comma-joined by start, then in the order of ``kinds``."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k, i)])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
