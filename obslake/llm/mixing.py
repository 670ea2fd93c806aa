"""Mixing sources to target weights with hash thresholds.

A source whose target is ``r`` times its size gives every document floor(r)
times, and once more to documents whose hash lies under a threshold.  The
threshold is found from a histogram of words by hash bucket; only the bucket
that holds the boundary is cut finer.  If the next document is larger than what
is left, a further threshold starts behind it for documents that still fit.
Nothing is sorted, and a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.common import materialise

_BITS = 15
_HASH_BITS = 60
_SENT_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words in a text, null counting as empty: runs without space or 0x09 to 0x0D."""
    spaces = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaces, " +"), "")).cast("long")


def budgets(sizes: dict[str | None, int], weights: Sequence[int] = (3, 1, 2), share: Fraction = Fraction(3, 2),
            most: int = 2) -> dict[str | None, Fraction]:
    """Targets by source: ``share`` of all sizes, dealt by weight, none above ``most`` times its source.

    Sources take ``weights`` in turn, in code point order with null last.
    What a source cannot take is dealt again to the others by weight."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] > most * sizes[s] * total}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: Fraction(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def _with_source(docs: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """Join ``docs`` to a table of one row per source, sent to every task if it is known to be small."""
    table = docs.sparkSession.createDataFrame(rows, f"source string, {schema}")
    same = docs["source"].eqNullSafe(table["source"])
    return docs.join(F.broadcast(table) if len(rows) <= _SENT_SOURCES else table, same).drop(table["source"])


def _states(docs: DataFrame, states: list[tuple]) -> DataFrame:
    """Documents that may still be taken, by their source's search state."""
    return _with_source(docs, states, "low long, high long, gap long").where(
        "h >= low and h < high and size <= gap and size > 0")


def _thresholds(docs: DataFrame, gaps: dict[str | None, int]) -> list[tuple]:
    """Per source, hash intervals (source, low, high, largest size) whose documents fill ``gaps``."""
    taken: list[tuple] = []
    start = {s: (0, g) for s, g in gaps.items() if g > 0}
    while start:
        # One nested threshold: the first place in hash order where the next document would not fit.
        bounds = {s: (low, 1 << _HASH_BITS, gap, gap) for s, (low, gap) in start.items()}
        for shift in range(_HASH_BITS - _BITS, -1, -_BITS):
            if not bounds:
                break
            fits = _states(docs, [(s, low, high, start[s][1]) for s, (low, high, _, _) in bounds.items()])
            bins = fits.groupBy("source", F.shiftright("h", shift).alias("bin")).agg(
                F.sum("size").alias("n"), F.min("h").alias("first"), F.max("h").alias("last"))
            over = bins.withColumn("upto", F.sum("n").over(Window.partitionBy("source").orderBy("bin")))
            left = [(s, rest) for s, (_, _, rest, _) in bounds.items()]
            cut = _with_source(over, left, "rest long").groupBy("source").agg(
                F.min(F.when(F.col("upto") > F.col("rest"), F.struct("bin", "first", "last"))).alias("edge"),
                F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))), F.lit(0)).alias("full"),
            )
            found = {r["source"]: r for r in cut.collect()}
            for s, (low, high, rest, gap) in list(bounds.items()):
                edge = found[s]["edge"] if s in found else None
                rest -= found[s]["full"] if s in found else 0
                if edge is None:  # all that is left fits
                    taken.append((s, start.pop(s)[0], high, gap))
                    bounds.pop(s)
                elif edge["first"] == edge["last"]:  # one hash value is the boundary
                    taken.append((s, start[s][0], edge["first"], gap))
                    start[s] = (edge["first"] + 1, rest)
                    bounds.pop(s)
                else:
                    bounds[s] = (max(low, edge["bin"] << shift), min(high, (edge["bin"] + 1) << shift), rest, gap)
        start = {s: (low, gap) for s, (low, gap) in start.items() if gap > gaps[s] // 1000}
    return [t for t in taken if t[1] < t[2]]


_PLAN = "source_size long, target double, whole int, more array<struct<low:long,high:long,most:long>>"


def _place(doc_id: Column) -> Column:
    """A document's place in hash order."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _HASH_BITS)


def _copies() -> Column:
    """How often the mix takes a row with columns size, h and those of the plan."""
    extra = F.exists("more", lambda t: (F.col("h") >= t["low"]) & (F.col("h") < t["high"]) & (F.col("size") <= t["most"]))
    return F.col("whole") + extra.cast("int")


def _plan(docs: DataFrame, weights: Sequence[int], share: Fraction, most: int) -> tuple[DataFrame, list[tuple]]:
    """Sizes of all documents, and what the mix takes of each source."""
    sized = materialise(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _place(F.col("doc_id")).alias("h")), "sizes")
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = budgets(sizes, weights, share, most)
    whole = {s: int(t // sizes[s]) if sizes[s] else 0 for s, t in targets.items()}
    more = _thresholds(sized, {s: round(targets[s] - whole[s] * sizes[s]) for s in sizes})
    return sized, [(s, sizes[s], float(targets[s]), whole[s], [t[1:] for t in more if t[0] == s]) for s in sizes]


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: Fraction = Fraction(3, 2),
        most: int = 2) -> DataFrame:
    """``docs`` (doc_id, source, text) to (doc_id, size, source_size, target, copies, part).

    ``copies`` says how often the mix takes the document whole, ``most`` times at
    most.  What a source then still lacks is taken from one document that is larger
    than that: ``part`` counts these words, 0 for all others.  Copies times size and parts add up to
    each source's target, but for a word per row that repeats that document's id.  Null texts have size 0, a null source is
    a source of its own, rows that repeat a doc_id are taken alike.  The mix
    holds one weight per source, so a table of sources is all that the driver
    sees."""
    sized, plan = _plan(docs, weights, share, most)
    taken = _with_source(sized, plan, _PLAN).withColumn("copies", _copies())
    sums = taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n")).collect()
    target = {source: round(target) for source, _, target, _, _ in plan}
    lacks = _with_source(taken, [(r["source"], target[r["source"]] - r["n"]) for r in sums], "lack long")
    spare = lacks.where((F.col("copies") == F.col("whole")) & (F.col("lack") > 0)).groupBy("source", "lack", "h").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")).where("size > lack")
    cut = spare.groupBy("source").agg(F.min(F.struct("h", "lack", "rows")).alias("cut")).collect()
    parts = [(r["source"], r["cut"]["h"], r["cut"]["lack"] // r["cut"]["rows"]) for r in cut]
    parts += [(source, -1, 0) for source in target.keys() - {r["source"] for r in cut}]
    in_part = (F.col("h") == F.col("cut_h")) & (F.col("copies") == F.col("whole"))
    return _with_source(taken, parts, "cut_h long, words long").select(
        "doc_id", "size", "source_size", "target", "copies", F.when(in_part, F.least("size", "words")).otherwise(0).alias("part"))


def take(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: Fraction = Fraction(3, 2),
         most: int = 2) -> DataFrame:
    """The documents of the mix with all their columns, as many rows for each as the mix takes copies.

    Documents without words are taken as their source is, and add nothing to it."""
    _, plan = _plan(docs, weights, share, most)
    rows = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"),
                       _place(F.col("doc_id")).alias("h"))
    copies = _with_source(rows, plan, _PLAN).select("doc", _copies().alias("n")).where("n > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), "n"))).select("doc.*")
