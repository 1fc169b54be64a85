"""Places: names that differ by a typing error, and areas where pickups are densest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.functions.numbers import exact
from tiered_etl.operators.links import connected
from tiered_etl.plans.profiles import kept_across_batches
from tiered_etl.session import stored
from tiered_etl.sources.tables import trip_records

# A name is taken for a misspelt one if a name one error away is at least this many times as frequent.
TIMES_AS_FREQUENT = 5
# A cell is dense if it holds this many times the mean number of pickups, as a fraction.
DENSE = (3, 2)
CELLS_PER_DEGREE = 1000


def _without(text: str, i: Column) -> Column:
    """`text` without its character at `i`, counted from 1."""
    return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))


def _swapped(text: str, i: Column) -> Column:
    """`text` with its characters at `i` and after it swapped."""
    return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(1)), F.substring(text, i, F.lit(1)),
                    F.substring(text, i + 2, F.length(text)))


def one_error_apart(forms: DataFrame) -> DataFrame:
    """Pairs (form, other) of the texts in `forms` that one removed, added, replaced or swapped character sets apart.

    Such texts are equal, or become equal once a character is removed from one or both of them, so they meet under what
    is left; no text is compared with all others.  Swapped neighbours are looked up directly.
    """
    places = F.sequence(F.lit(1), F.length("form"))
    left = F.array_distinct(F.concat(F.array("form"), F.transform(F.when(F.length("form") > 0, places).otherwise(F.array().cast("array<int>")), lambda i: _without("form", i))))
    index = forms.select("form", F.explode(left).alias("left"))
    near = index.join(index.withColumnRenamed("form", "other"), "left").where("form != other").select("form", "other").distinct()
    near = near.where(F.levenshtein("form", "other") == 1)
    swaps = forms.where(F.length("form") > 1).select("form", F.explode(F.transform(F.sequence(F.lit(1), F.length("form") - 1), lambda i: _swapped("form", i))).alias("other"))
    return near.unionAll(swaps.join(forms.withColumnRenamed("form", "other"), "other", "left_semi").where("form != other").select("form", "other")).distinct()


def corrected_names(names: DataFrame, column: str) -> DataFrame:
    """Each distinct text of `column` with its `rows` and `zone_name`, the most frequent spelling of what it stands for.

    Spellings that differ in case or outer spaces are one form.  A form one error away from a much more frequent one
    belongs to it, and with it to what that one belongs to.
    """
    texts = stored(names.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("form", F.lower(F.trim(column))), "name-counts")
    spelling = F.min(F.struct((-F.col("rows")).alias("r"), F.col(column).alias("text")))["text"]
    forms = texts.groupBy("form").agg(F.sum("rows").alias("form_rows"), spelling.alias("zone_name"))
    frequency = forms.select("form", "form_rows")
    right = (one_error_apart(forms.select("form")).join(frequency, "form").join(frequency.toDF("other", "other_rows"), "other")
             .where(F.col("other_rows") >= TIMES_AS_FREQUENT * F.col("form_rows"))
             .groupBy("form").agg(F.min(F.struct((-F.col("other_rows")).alias("r"), "other"))["other"].alias("right")))
    right = stored(right, "right-names")
    resolved, following = right, right.toDF("right", "next")
    while True:  # each step leads to a form several times as frequent, so there are few
        further = resolved.join(following, "right", "left")
        if further.where("next is not null").isEmpty():
            break
        resolved = stored(further.select("form", F.coalesce("next", "right").alias("right")), "right-names")
    names_of = forms.select(F.col("form").alias("right"), "zone_name")
    return (texts.join(resolved, "form", "left").withColumn("right", F.coalesce("right", "form"))
            .join(names_of, "right").select(column, "rows", "zone_name"))


def hotspots(pickups: DataFrame) -> DataFrame:
    """Connected areas of dense cells of the map: cell_y and cell_x of the first cell, number of cells and pickups.

    `pickups` holds pickup_longitude and pickup_latitude.  Cells are counted before anything else, so a crowded one is
    a single row, and only dense ones are linked with their neighbours.
    """
    def cell(degrees: str) -> Column:
        return F.floor(exact(degrees).cast("decimal(32,6)") * F.lit(CELLS_PER_DEGREE)).cast("bigint")

    x, y = "pickup_longitude", "pickup_latitude"
    placed = pickups.where((F.abs(x) < float("inf")) & (F.abs(y) < float("inf")) & ((F.col(x) != 0) | (F.col(y) != 0)))
    cells = stored(placed.groupBy(cell(y).alias("cell_y"), cell(x).alias("cell_x")).agg(F.count(F.lit(1)).alias("trips")), "cells")
    total, count = cells.agg(F.coalesce(F.sum("trips"), F.lit(0)), F.count(F.lit(1))).first()
    times, of = DENSE
    dense = cells.where(F.col("trips").cast("decimal(38,0)") * of * count >= times * total).select(F.struct("cell_y", "cell_x").alias("cell"), "trips")
    ahead = F.array(*[F.struct((F.col("cell.cell_y") + dy).alias("cell_y"), (F.col("cell.cell_x") + dx).alias("cell_x"))
                      for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))])  # the other four neighbours look ahead to this one
    links = dense.select("cell", F.explode(ahead).alias("other")).join(dense.select(F.col("cell").alias("other")), "other", "left_semi")
    areas = connected(links.select("cell", "other")).toDF("cell", "first")
    return (dense.join(areas, "cell", "left").groupBy(F.coalesce("first", "cell").alias("first"))
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("trips").alias("trips"))
            .select("first.cell_y", "first.cell_x", "cells", "trips"))


def pickup_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The areas where pickups are densest, each trip counted once across batches."""
    return hotspots(kept_across_batches(trip_records(spark, root)))
