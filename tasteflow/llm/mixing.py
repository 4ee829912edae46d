"""Mixing document sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  Its documents all start with the
same number of copies, target over source size, of which the whole part is
certain and the rest is a probability.  Two documents of a source at a time
trade words of that probability mass, at random but fair odds, until one of them
is certainly in or out.  The other carries the remainder on, so the source's
expected words never change.

Trades run as a reduction tree: each small group of documents folds down to one
remainder, remainders fold in groups again, and only one document per source
is left to be rounded to the nearer side.  Random numbers are hashes of the
document id, so the same input gives the same mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.llm.common import cut_lineage

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
GROUP = 32
SMALL_ROWS = 50_000


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of every source of ``sized`` (``source``, ``size``).

    Sources in code-point order, null last, take the weights in turn and
    divide ``share`` times all words by weight.  No target exceeds
    ``max_repeats`` times its source's words; what a full source cannot take
    goes to the others by weight.  The common words-per-weight level solves
    each case of "the first k sources are full", ordered by how soon they
    fill, and the right case is the one with the highest level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, onwards = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(everything) * share
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", turn)
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _trade(held: Column, new: Column) -> Column:
    """Trade mass between the remainder ``held`` and ``new`` until one of them is decided."""
    full_held, mass_held = (1 - held.p) * held.w, held.p * held.w
    full_new, mass_new = (1 - new.p) * new.w, new.p * new.w
    gain, loss = F.least(full_held, mass_new), F.least(mass_held, full_new)

    def result(decided: Column, taken: int, kept: Column, p: Column) -> Column:
        entry = F.struct(decided.doc_id.alias("doc_id"), F.lit(taken).alias("extra"))
        return F.struct(F.array_append(held.done, entry).alias("done"), kept.doc_id.alias("doc_id"), kept.w.alias("w"), p.alias("p"))

    return (
        F.when(held.doc_id.isNull(), F.struct(held.done.alias("done"), new.doc_id.alias("doc_id"), new.w.alias("w"), new.p.alias("p")))
        .when(
            new.u * (gain + loss) < loss,
            F.when(full_held <= mass_new, result(held, 1, new, new.p - gain / new.w)).otherwise(result(new, 0, held, held.p + gain / held.w)),
        )
        .otherwise(F.when(mass_held <= full_new, result(held, 0, new, new.p + loss / new.w)).otherwise(result(new, 1, held, held.p - loss / held.w)))
    )


def _fold(units: DataFrame, level: int) -> DataFrame:
    """Fold every group of ``units`` to its decisions (``done``) and one remainder."""
    chance = F.pmod(F.xxhash64(F.lit(level), "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    start = F.expr("named_struct('done', cast(array() as array<struct<doc_id:bigint,extra:int>>), 'doc_id', cast(null as bigint), 'w', 0D, 'p', 0D)")
    items = F.sort_array(F.collect_list(F.struct(chance.alias("u"), "doc_id", "w", "p")))
    return units.groupBy("source", "grp").agg(items.alias("items")).select("source", "grp", F.aggregate("items", start, _trade).alias("r"))


def _joinable(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast when it is small, so that a large source stays spread."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes every document of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (words of its source) and ``copies``.  Documents
    without words are not taken.  Rows that repeat an id within a source are
    taken together.
    """
    sized = cut_lineage(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", count_words(F.col("text")).alias("size")))
    targets = _joinable(cut_lineage(source_targets(sized, weights, share, max_repeats)))
    words = sized.where("size > 0").groupBy("source", "doc_id").agg(F.sum("size").cast("double").alias("w"))
    groups = words.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    known = targets.join(groups, targets.source.eqNullSafe(groups.source)).select(
        targets.source, "groups", F.try_divide("target", "source_size").alias("rate")
    )
    units = (
        words.join(known, words.source.eqNullSafe(known.source))
        .select(words.source, "doc_id", "w", (F.col("rate") % 1).alias("p"), F.pmod(F.xxhash64("doc_id"), "groups").alias("grp"))
        .where("p > 0")
    )
    decided, level, widest = [], 0, groups.agg(F.max("groups")).first()[0] or 0
    while True:
        folded = cut_lineage(_fold(units, level))
        decided.append(folded.select("source", F.explode("r.done").alias("d")).select("source", "d.doc_id", "d.extra"))
        if widest <= 1:
            break
        units = folded.select("source", "r.doc_id", "r.w", "r.p", F.floor(F.col("grp") / GROUP).alias("grp"))
        level, widest = level + 1, -(-widest // GROUP)
    decided.append(folded.select("source", "r.doc_id", F.when(F.col("r.p") >= 0.5, 1).otherwise(0).alias("extra")))
    extra = reduce(DataFrame.unionByName, decided).where("extra > 0")

    with_target = sized.join(targets, sized.source.eqNullSafe(targets.source)).select(sized["*"], "source_size", "target")
    whole = F.floor(F.try_divide("target", "source_size"))
    copies = F.when(F.col("size") == 0, 0).otherwise(whole + F.coalesce("extra", F.lit(0)))
    matched = (with_target.doc_id == extra.doc_id) & with_target.source.eqNullSafe(extra.source)
    return with_target.join(extra, matched, "left").select(with_target["*"], copies.cast("bigint").alias("copies"))


def repeat_to_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as :func:`mix_sources` takes it."""
    taken = mix_sources(docs, **options).where("copies > 0").select("doc_id", "source", "copies").distinct()
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).alias("mix")
    same = (F.col("docs.doc_id") == F.col("mix.doc_id")) & F.col("docs.source").eqNullSafe(F.col("mix.source"))
    return docs.where(count_words(F.col("text")) > 0).alias("docs").join(copies, same).select("docs.*")
