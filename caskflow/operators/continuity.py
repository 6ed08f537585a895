"""Items over time: codes that continue others, and months from which an item sells at another level."""

from __future__ import annotations

from collections.abc import Iterator
from math import lcm, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.operators._common import dated, join_small
from caskflow.operators.items import item_catalog
from caskflow.session import materialize

# Descriptions are alike from a similarity of SHARED / OF on.
SHARED, OF = 4, 5


def _pieces(text: str) -> Column:
    """The distinct three-character pieces of a text column; a shorter text is its own piece."""
    return F.expr(f"array_distinct(transform(sequence(1, greatest(length({text}) - 2, 1)), i -> substring({text}, i, 3)))")


def _similar_descriptions(described: DataFrame, group: list[str]) -> DataFrame:
    """Pairs (``old``, ``new``) of similar descriptions within a group, each with itself included.

    Only pairs are returned of which one has a code that begins after one of the other has ended.

    Two similar sets differ in at most a ninth of the pieces of both, counted
    together.  So if the pieces are dealt into one part more than that, at least
    one part holds the same pieces of both; only descriptions with such a part in
    common are compared.  Sizes differ by a quarter at most, so sizes are put in
    steps of a quarter, and a description is dealt for its own step and the next.
    Up to the comparison, a description is a number and a mark of 64 bits, in
    which each piece turns one bit over.  Marks differ in no more bits than sets
    in pieces, which leaves out most other pairs where they meet.
    """
    span = [F.min("last_month").alias("ended"), F.max("first_month").alias("begun")]
    texts = materialize(described.groupBy(*group, "item_description").agg(*span).withColumn("id", F.monotonically_increasing_id()))
    sets = texts.select("id", "ended", "begun", F.xxhash64(*group).alias("place"), F.transform(_pieces("item_description"), lambda piece: F.xxhash64(piece)).alias("pieces"))
    mark = F.expr("aggregate(pieces, 0L, (mark, piece) -> mark ^ shiftleft(1L, cast(pmod(piece, 64) as int)))")
    step = F.ceil(F.log("n") / F.log(F.lit(OF / SHARED)))
    dealt = sets.withColumns({"mark": mark, "n": F.size("pieces")}).withColumn("step", F.explode(F.array(step, step + 1)))
    parts = F.floor(2 * F.pow(F.lit(OF / SHARED), "step") * (OF - SHARED) / (OF + SHARED)).cast("int") + 1
    same = F.expr("transform(sequence(1, parts), i -> xxhash64(place, step, i, aggregate(filter(pieces, p -> pmod(p, parts) = i - 1), 0L, (all, p) -> all ^ p)))")
    keys = dealt.withColumn("parts", parts).select("id", "ended", "begun", "mark", "n", F.explode(same).alias("part"))
    one, two = keys.alias("one"), keys.alias("two")
    met = one.join(two, F.col("one.part") == F.col("two.part")).where(
        "one.id <= two.id and (two.begun > one.ended or one.begun > two.ended)"
        f" and {OF + SHARED} * bit_count(one.mark ^ two.mark) <= {OF - SHARED} * (one.n + two.n)"
    )
    met = met.select(F.col("one.id").alias("id"), F.col("two.id").alias("other_id")).distinct()
    other = texts.select(F.col("id").alias("other_id"), F.struct(*group).alias("other_group"), F.col("item_description").alias("other"))
    met = met.join(texts.drop("ended", "begun"), "id").join(other, "other_id").where(F.struct(*group) == F.col("other_group"))
    met = met.withColumns({"pieces": _pieces("item_description"), "other_pieces": _pieces("other")})
    both = F.size(F.array_intersect("pieces", "other_pieces"))
    either = F.size(F.array_union("pieces", "other_pieces"))
    similar = met.where(OF * both >= SHARED * either).withColumn("similarity", both / either)
    ways = F.array_distinct(F.array(*[F.struct(F.col(a).alias("old"), F.col(b).alias("new")) for a, b in (("item_description", "other"), ("other", "item_description"))]))
    return similar.select(*group, "similarity", F.inline(ways))


def renumbered_items(df: DataFrame) -> DataFrame:
    """Item codes that went out of use, each with the code under which the item goes on.

    A code can continue another if it first sells after the other's last month,
    has the same type, supplier and numbers in its description (sizes and
    years), and shares at least four fifths of the three-character pieces of
    both descriptions.  The most similar code is taken, then the earliest, then
    the smallest.  Codes are matched by their distinct descriptions and months,
    so many codes of one description are not compared with each other.
    """
    numbers = F.array_join(F.regexp_extract_all("item_description", F.lit("[0-9]+"), F.lit(0)), " ")
    catalog = item_catalog(df).dropna(subset=["item_description", "item_type", "supplier", "first_month"]).withColumn("numbers", numbers)
    catalog = materialize(catalog.select("item_code", "item_description", "item_type", "supplier", "numbers", "first_month", "last_month"))
    group = ["item_type", "supplier", "numbers"]
    pairs = materialize(_similar_descriptions(catalog, group))
    ended = catalog.select(*group, F.col("item_description").alias("old"), "last_month").distinct()
    begun = catalog.groupBy(*group, F.col("item_description").alias("new"), "first_month").agg(F.min("item_code").alias("new_code"))
    options = pairs.join(ended, [*group, "old"]).join(begun, [*group, "new"]).where("first_month > last_month")
    best = F.min(F.struct((-F.col("similarity")).alias("unlike"), "first_month", "new_code")).alias("best")
    found = options.groupBy(*group, "old", "last_month").agg(best)
    codes = catalog.withColumnRenamed("item_description", "old").drop("first_month")
    return codes.join(found, [*group, "old", "last_month"]).select(
        F.col("item_code").alias("old_code"), "best.new_code", (-F.col("best.unlike")).alias("similarity"), "last_month", "best.first_month"
    )


SHORTEST_RUN = 3


def find_cuts(series: list[int]) -> list[int]:
    """Where to cut a series so that squared distances from the runs' means, plus a price for each cut, are smallest.

    Runs have at least three values.  A cut costs 2 ln(n) times half the mean squared
    step between neighbours.  The best cuts of the rest of the series are found from the
    end to the start.  Squares are kept as whole multiples, so equal costs are recognised:
    then fewer cuts are taken, and of as many the earlier ones.
    """
    n = len(series)
    if n < 2 * SHORTEST_RUN:
        return []
    common = lcm(*range(1, n + 1))
    steps = sum((b - a) ** 2 for a, b in zip(series, series[1:]))
    price = log(n) * steps / (n - 1)
    sums, squares = [0], [0]
    for value in series:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)

    def spread(start: int, end: int) -> int:
        return common * (squares[end] - squares[start]) - common // (end - start) * (sums[end] - sums[start]) ** 2

    # For each start, the spread, the number of cuts and the first cut of the best way to divide the rest.
    best: dict[int, tuple[int, int, int]] = {}
    for start in [*range(n - SHORTEST_RUN, SHORTEST_RUN - 1, -1), 0]:
        cost, cuts, first = spread(start, n), 0, n
        for cut in range(start + SHORTEST_RUN, n - SHORTEST_RUN + 1):
            other_cost, other_cuts = spread(start, cut) + best[cut][0], best[cut][1] + 1
            saved = cost - other_cost
            if other_cuts == cuts:
                better = saved > 0
            elif steps:
                better = saved / common > (other_cuts - cuts) * price
            else:
                better = saved > 0 or saved == 0 and other_cuts < cuts
            if better:
                cost, cuts, first = other_cost, other_cuts, cut
        best[start] = cost, cuts, first
    found, at = [], best[0][2]
    while at < n:
        found.append(at)
        at = best[at][2]
    return found


def _shifts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        found = []
        for series in batch:
            cents = [int(value) for value in series]
            cuts = find_cuts(cents)
            bounds = [0, *cuts, len(cents)]
            levels = [sum(cents[a:b]) / (b - a) / 100 for a, b in zip(bounds, bounds[1:])]
            found.append([{"at": cut, "before": a, "after": b} for cut, a, b in zip(cuts, levels, levels[1:])])
        yield pd.Series(found)


def sales_level_shifts(df: DataFrame) -> DataFrame:
    """Months from which an item's retail sales lie at a lastingly higher or lower level.

    One row for each shift: the first month of the new level and the mean monthly
    sales before and after it.  Months in which an item has no rows are unknown
    and skipped.  See :func:`find_cuts` for what counts as lasting.  An item's
    history is one number a month, so it fits in one row.
    """
    cents = (F.coalesce(F.sum("retail_sales"), F.lit(0)) * 100).cast("decimal(38,0)")
    monthly = dated(df).groupBy("item_code", "p").agg(cents.alias("cents"))
    series = monthly.groupBy("item_code").agg(F.array_sort(F.collect_list(F.struct("p", "cents"))).alias("months"))
    shifts = F.pandas_udf(_shifts, "array<struct<at:int,before:double,after:double>>")
    found = series.withColumn("shifts", shifts(F.expr("transform(months, m -> string(m.cents))")))
    found = found.select("item_code", "months", F.explode("shifts").alias("shift")).withColumn("p", F.expr("months[shift.at].p"))
    return found.select(
        "item_code",
        F.floor(F.col("p") / 12).cast("int").alias("year"),
        (F.col("p") % 12 + 1).cast("int").alias("month"),
        F.col("shift.before").alias("level_before"),
        F.col("shift.after").alias("level_after"),
    )
