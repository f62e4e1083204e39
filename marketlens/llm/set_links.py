"""Links between sets that overlap by a share of their union, and the groups they form.

Sets are rows of a sparse matrix with a column for each element.  Pairs come
from places where sets meet, such as a rare column or a sketch bucket.  Whoever
meets is first compared with one central row of each place; later rounds only
compare rows that are not yet known to belong together, so large groups of
near copies cost a few comparisons a row.  The rows that are left are compared
where they share a rare column.  Bounds on the overlap that follow from sizes
and from columns no other row has discard pairs before their sets are read.
No place, group or pair is capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, stored

STAR_ROUNDS = 4
STAR_CENTRES = 8


def can_overlap(a: str, shared_a: str, b: str, shared_b: str, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` can share ``percent`` of their union.

    They have in common at most the columns that either shares with any row.
    """
    return (100 + percent) * F.least(shared_a, shared_b) >= percent * (F.col(a) + F.col(b))


def can_reach(common: Column, a: str, b: str, percent: int) -> Column:
    """Whether sets with ``common`` shared columns among their rarest can still overlap enough.

    Beyond the last of the rarest columns of one of them, at most the columns left there are shared.
    """
    left = F.greatest(a, b) - F.floor(F.greatest(a, b) * (100 - percent) / 100) - 1
    return (100 + percent) * (common + left) >= percent * (F.col(a) + F.col(b))


def rarest_columns(sets: DataFrame, percent: int) -> DataFrame:
    """``set, size, shared, rarest`` of the sets (``set, size, grams``) that can have a partner.

    ``shared`` counts the columns that another row has too.  ``rarest`` lists
    so many of them, from rare to frequent, that partners have one in common.
    """
    entries = sets.select("set", "size", F.explode("grams").alias("gram"))
    frequent = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    needed = F.floor(F.col("size") * (100 - percent) / 100) + 1 - (F.col("size") - F.size("grams"))
    return (entries.join(frequent, "gram").groupBy("set", "size")
            .agg(F.sort_array(F.collect_list(F.struct("rows", "gram"))).alias("grams"))
            .withColumn("needed", needed.cast("int")).where("needed > 0")
            .select("set", "size", F.size("grams").alias("shared"), F.slice("grams", F.lit(1), F.col("needed"))["gram"].alias("rarest")))


def undecided(meetings: DataFrame, known: DataFrame | None) -> DataFrame:
    """``meetings`` (``set, size, shared, place``) with each row's ``group``, at places where several groups meet."""
    if known is None:
        return meetings.withColumn("group", F.col("set"))
    rows = (meetings.join(known.select(F.col("node").alias("set"), "component"), "set", "left")
            .select("set", "size", "shared", "place", F.coalesce("component", "set").alias("group")))
    several = rows.groupBy("place").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("place")
    return rows.join(several, "place")


def star_pairs(rows: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each row some central rows of other groups, those it meets most often first, as ``a, b``.

    A row with few columns of its own is near the middle of its group and links
    to most others.  The first turn finds one such row for all places of a
    group; later ones choose in each place anew, for rows that link to others only.
    """
    chance = F.xxhash64(F.lit(turn), "set") if turn == 0 else F.xxhash64(F.lit(turn), "set", "place")
    order = F.pmod(chance, F.lit(1 << 20)) * F.pow(1 + F.col("size") - F.col("shared"), F.lit(2))
    centre = F.min(F.struct(order, "set", "size", "shared", "group")).alias("centre")
    met = F.sort_array(F.collect_list(F.struct("times", "b")), asc=False)
    return (rows.join(rows.groupBy("place").agg(centre), "place").where("centre.group != group")
            .where(can_overlap("size", "shared", "centre.size", "centre.shared", percent))
            .groupBy(F.col("set").alias("a"), F.col("centre.set").alias("b")).agg(F.count(F.lit(1)).alias("times"))
            .groupBy("a").agg(F.slice(met, 1, 1 if turn == 0 else STAR_CENTRES)["b"].alias("b")).select("a", F.explode("b").alias("b")))


def remaining_pairs(rows: DataFrame, columns: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that share one of their rarest columns and may overlap enough, each once."""
    rows = rows.join(columns.select("set", "rarest"), "set")
    left, right = rows.alias("l"), rows.alias("r")
    common = F.array_intersect("l.rarest", "r.rarest")
    return (left.join(right, (F.col("l.place") == F.col("r.place")) & (F.col("l.group") < F.col("r.group"))
                      & can_overlap("l.size", "l.shared", "r.size", "r.shared", percent)
                      & (F.get(common, F.lit(0)) == F.col("l.place"))
                      & can_reach(F.size(common), "l.size", "r.size", percent))
            .select(F.col("l.set").alias("a"), F.col("r.set").alias("b")))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose overlap reaches ``percent`` of their union."""
    own = sets.select(F.col("set").alias("a"), F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    other = sets.select(F.col("set").alias("b"), F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    return (pairs.join(own, "a").join(other, "b")
            .withColumn("overlap", F.size(F.array_intersect("grams_a", "grams_b")))
            .where(100 * F.col("overlap") >= percent * (F.col("size_a") + F.col("size_b") - F.col("overlap")))
            .select("a", "b"))


def joined_groups(known: DataFrame | None, links: DataFrame) -> DataFrame | None:
    """``known`` (``node, component``) with the groups joined that new ``links`` (``a, b``) connect.

    Only the groups that a link touches are worked on, not the links found before.
    """
    if links.isEmpty():
        return known
    if known is None:
        return connected_components(links)
    for end in ("a", "b"):
        links = (links.join(known.select(F.col("node").alias(end), "component"), end, "left")
                 .withColumn(end, F.coalesce("component", end)).drop("component"))
    joined = connected_components(links)
    moved = (known.join(joined.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
             .select("node", F.coalesce("into", "component").alias("component")))
    return stored(moved.unionByName(joined.join(known, "node", "left_anti")), "groups")


def linked_sets(sets: DataFrame, percent: int, buckets: DataFrame | None = None) -> DataFrame:
    """``node, component`` of the sets (``set, size, grams``) that have a partner.

    Rows meet in ``buckets`` (``set, place``) if given, else in their rarest
    columns.  With buckets, only rows that still meet another group's rows in
    one of them after the star rounds are compared where they share a rare column.
    """
    columns = stored(rarest_columns(sets, percent), "columns")
    rarest = columns.select("set", "size", "shared", F.explode("rarest").alias("place"))
    places = rarest if buckets is None else buckets.join(columns.select("set", "size", "shared"), "set")
    known = None
    for turn in range(STAR_ROUNDS):
        pairs = star_pairs(undecided(places, known), turn, percent)
        known = joined_groups(known, stored(similar_pairs(pairs, sets, percent), "links"))
    if buckets is not None:
        rarest = rarest.join(undecided(places, known).select("set").distinct(), "set", "left_semi")
    pairs = remaining_pairs(undecided(rarest, known), columns, percent)
    known = joined_groups(known, stored(similar_pairs(pairs, sets, percent), "links"))
    return known if known is not None else sets.sparkSession.createDataFrame([], "node long, component long")
