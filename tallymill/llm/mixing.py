"""Mixing sources to target weights by taking each document a whole number of times.

A source's target fixes how often its documents are taken on average, say 1.3 times. Tossing a coin
per document for the fraction would miss the target by a random amount. Pivotal rounding instead
lets two fractions duel: words of expected mass pass from one document to the other, in a random
direction that favours neither, until one of them is at 0 or 1. Duels keep the source's total and
every document's chance, so only the one fraction left at the very end adds any error.

The duels run in a tree per source. Each node settles about `FAN_IN` fractions and passes one on, so
a source of any size is spread over all tasks. Everything is done with built-in functions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallymill.functions import bind
from tallymill.llm.columns import (
    WORD_PATTERN,
    broadcast_if_small,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from tallymill.operators.running import with_prefix_sums
from tallymill.operators.skew import lookup_as_struct
from tallymill.sources.workspace import materialize

FAN_IN = 128


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Weights by the name of the source. A source that is not listed is left out of the mix."""
    cases = (
        when(col("source").eqNullSafe(name), float(it)) for name, it in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """The given weights in turn, again and again, for the sources by code point with null last."""
    turn = (col("source_number") - 1) % len(weights)
    return get(lit([float(weight) for weight in weights]), turn.cast("int"))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Set each row's `size` in words, its source's `source_size` and `target`, and its `copies`.

    The sources share `budget` times all words by `weight`, an expression over one row per source
    with `source`, `source_size` and `source_number`, its place from 1 by code point with null last;
    `F.pow("source_size", 0.7)` flattens the natural mix. Weights count to 18 decimal places. A
    target stops at `max_copies` times the source's size, and the others share the excess by weight.
    The words taken from a source miss its target by at most half of one of its documents.

    The result follows from the rows and `seed` alone, not from their order or partitioning. Null is
    a source like any other. A document without words gets 0 copies. Rows that agree in `doc_id`,
    `source` and `text` are rounded together, as one document of their combined size. Texts count
    to their end, columns with the four names above are replaced, and an empty table stays empty.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget must not be negative, and max_copies must be at least 1"
        )
    key = struct("doc_id", "source", xxhash64(text_or_empty()).alias("text_hash"))
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    units = materialize(
        docs.groupBy(key.alias("key"), size.alias("size"))
        .agg(count("*").alias("rows"))
        .withColumn("unit", monotonically_increasing_id())
    )
    sources = _compute_source_targets(units, weight, budget, max_copies)
    units = units.join(
        broadcast_if_small(sources), _source_key("key.source") == col("source_key")
    )

    rate = F.least(try_divide("target", "source_size"), lit(float(max_copies)))
    rate = when(col("size") > 0, rate).otherwise(0.0)
    words = col("size") * col("rows")
    draw = xxhash64("key", lit(seed))
    fractions = units.filter(rate % 1 > 0).select(
        "source_key",
        pmod(draw, ceil(col("units") / FAN_IN)).alias("node"),
        _build_fraction_struct(draw, col("unit"), words, rate % 1 * words).alias(
            "fraction"
        ),
    )
    rounded_up = _apply_pivotal_sampling(
        fractions, sources.agg(F.max("units")).first()[0] or 0
    )

    copies = floor(rate) + coalesce("extra", lit(0))
    plan = units.join(rounded_up.withColumn("extra", lit(1)), "unit", "left").select(
        "key", "size", "source_size", "target", copies.cast("int").alias("copies")
    )
    planned, found = lookup_as_struct(docs, key, plan)
    return planned.withColumns({name: found[name] for name in plan.columns[1:]}).drop(
        found
    )


def mix_sources(docs: DataFrame, weight: Column, **options: float) -> DataFrame:
    """Each row of `docs`, unchanged, as many times as `plan_mix` with these arguments takes it."""
    planned = plan_mix(pack_rows(docs, "doc_id", "source"), weight, **options)
    return unpack_rows(
        planned.withColumn("copy", explode(array_repeat(lit(0), "copies"))), docs
    )


def _source_key(source: str) -> Column:
    """A hash of fixed width that stands for a source, also for the null one."""
    return coalesce(md5(col(source).cast("string")), lit(""))


def _compute_source_targets(
    units: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """One row per source, with its `source_size`, its `target` and its number of `units`.

    Sources reach their limits in the order of limit per weight. Supposing that those before some
    source have done so gives a number of words per weight, and the true number is the largest.
    """
    sizes = units.groupBy("key.source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"), count("*").alias("units")
    )
    by_name = [asc_nulls_last("source")]
    numbered = with_prefix_sums(sizes, [], by_name, {"source_number": lit(1)})
    # As decimals, weights have the same sums however the sources are divided among tasks.
    sources = materialize(
        numbered.withColumn("weight", greatest(weight, lit(0)).cast("decimal(38,18)"))
        .withColumn("limit", when(col("weight") > 0, max_copies * col("source_size")))
        .withColumn("share", col("weight").cast("double"))
    )
    size, limits = (
        it or 0 for it in sources.agg(F.sum("source_size"), F.sum("limit")).first()
    )

    last_filled_first = [desc(col("limit") / col("share")), "source_number"]
    amounts = {"open_weight": col("weight"), "open_limit": col("limit")}
    supposed = with_prefix_sums(
        sources.filter("weight > 0"), [], last_filled_first, amounts
    )
    left = float(budget) * size - (limits - col("open_limit"))
    level = supposed.agg(F.max(left / col("open_weight"))).first()[0] or 0.0
    return sources.select(
        _source_key("source").alias("source_key"),
        "source_size",
        "units",
        F.least("limit", level * col("share")).alias("target"),
    )


def _build_fraction_struct(
    draw: Column, unit: Column, words: Column, mass: Column
) -> Column:
    """A document of so many `words`, of which `mass` are expected to be taken once more."""
    fields = {"draw": draw, "unit": unit, "words": words, "mass": mass}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _apply_pivotal_sampling(fractions: DataFrame, most_fractions: int) -> DataFrame:
    """The `unit`s that are rounded up, given each one's `fraction` and its leaf `node`."""
    winners, nodes = [], most_fractions
    while not winners or nodes > 1:
        entrants = sort_array(collect_list("fraction"))
        settled = materialize(
            fractions.groupBy("source_key", "node")
            .agg(_run_pivotal_steps(entrants, level=len(winners)).alias("outcome"))
            .select("source_key", "node", "outcome.*")
        )
        winners.append(settled.select(explode("winners").alias("unit")))
        fractions = settled.withColumn("node", expr(f"node div {FAN_IN}"))
        nodes = -(-nodes // FAN_IN)
    # The last fraction of a source has no one to duel with, and goes to the nearer of 0 and 1.
    last = fractions.filter("2 * fraction.mass >= fraction.words").select(
        "fraction.unit"
    )
    return reduce(DataFrame.union, winners, last)


def _run_pivotal_steps(entrants: Column, level: int) -> Column:
    """Let the open `fraction` duel each entrant in turn, and list the `winners` that reach 1."""

    def outcome(fraction: Column, winners: Column) -> Column:
        return struct(fraction.alias("fraction"), winners.alias("winners"))

    def duel(state: Column, challenger: Column) -> Column:
        holder = state["fraction"]
        winners = state["winners"]
        mass = holder["mass"] + challenger["mass"]

        def move_mass(gainer: Column, loser: Column) -> Column:
            rest = loser.withField("mass", mass - gainer["words"])
            return when(
                mass >= gainer["words"],
                outcome(rest, array_append(winners, gainer["unit"])),
            ).otherwise(outcome(gainer.withField("mass", mass), winners))

        # The holder ends with the most or the least it can hold, at odds that keep its mean.
        most = F.least(holder["words"], mass)
        least = mass - F.least(challenger["words"], mass)
        chance = (
            shiftrightunsigned(xxhash64(challenger["draw"], lit(level)), 11) / 2**53
        )
        gains = chance * (most - least) < holder["mass"] - least
        return when(gains, move_mass(holder, challenger)).otherwise(
            move_mass(challenger, holder)
        )

    def fold(entrants: Column) -> Column:
        first = outcome(get(entrants, 0), array().cast("array<long>"))
        return aggregate(F.slice(entrants, 2, F.size(entrants)), first, duel)

    return bind(entrants, fold)
