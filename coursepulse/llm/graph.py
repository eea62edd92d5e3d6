"""Groups of linked items, found without collecting any group in one place."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.shared import written

#: The upper 48 bits of a bucket's hash tell buckets apart; zeros in place of the others take no room in a shuffle.
#: Buckets that fall together cost a few more comparisons and nothing else.
BUCKET_BITS = -(1 << 16)

#: Up to so many items of a bucket are all compared with one another, if need be.
CROWD = 16

#: A part is rare if at most so many of the items in fuller buckets have it.
RARE = 64


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links(a, b)``: columns ``id, component``.

    Alternates two steps until nothing changes: hang each item's larger
    neighbours on its smallest neighbour, then hang the item and its smaller
    neighbours there too.  Each step is one grouped minimum and one join, so a
    group of any size is spread over many tasks.  The number of rounds grows
    with the logarithm of the longest chain.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    )
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before or size[0] == 0:
            break
        before = size
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
            .where("u <> v")
            .distinct()
        )
        edges = written(small)
    roots = edges.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def _rare_parts(items: DataFrame) -> DataFrame:
    """``id, spare, rare`` for ``items(id, parts, spare)``: the parts that at most ``RARE`` items have, as ``n, part``, rarest first."""
    items = written(items)
    each = items.select("id", F.explode("parts").alias("part"))
    counted = each.withColumn("n", F.count("*").over(Window.partitionBy("part"))).where(F.col("n") <= RARE)
    rare = counted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "part"))).alias("rare"))
    return written(items.select("id", "spare").join(rare, "id", "left").withColumn("rare", F.coalesce("rare", F.array())))


def link_within_buckets(
    members: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    fits: Callable[[Column, Column], Column],
    carried: Sequence[str] = (),
    parts: Callable[[DataFrame], DataFrame] | None = None,
    marks: DataFrame | None = None,
) -> DataFrame:
    """All links that matter among items that share a bucket, without listing all pairs.

    ``members(bucket, id, filed, *carried)``, with 64-bit hashes as buckets, has a row for every bucket that an item
    is filed under or looks into; two items can only be linked in a bucket that one of them is filed under.
    ``fits(a, b)`` tells from the ids and ``carried`` columns of two items, given as structs,
    whether they can be linked at all, and ``verify`` keeps the rows of ``pairs(a, b)`` that truly are.
    First every item is compared with the smallest filed member of each of its buckets.
    Those that this leaves in different groups are then compared with one
    another, so no link between two groups is lost, while a bucket full of
    near copies costs one comparison per copy.

    Most items meet no other in most of their buckets.  So if the ``carried`` columns are large, they had better come from
    ``marks(id, *carried)``, which are only joined to the rest.

    Many items can be somewhat like a large group and yet be linked with none of it.  ``parts`` spares comparing them with all its
    members: for ``ids(id)`` it returns ``id, parts, spare``, the distinct parts of each item as 64-bit hashes and how many
    of them an item linked with it can lack.  In buckets of more than ``CROWD`` items, two items are then only compared if

    * they share a part that is rare among these items, and neither has too many rarer ones, or
    * neither has more rare parts than the other can lack.

    Each struct that ``fits`` gets has the number of parts that the other item lacks for certain as ``own``.
    """
    every = Window.partitionBy("bucket")
    ids = members.select(F.col("bucket").bitwiseAND(F.lit(BUCKET_BITS)).alias("bucket"), "id", *(carried if marks is None else ()), "filed").select(
        "*",
        F.min(F.when(F.col("filed"), F.col("id"))).over(every).alias("first_id"),
        F.min("id").over(every).alias("low"),
        F.max("id").over(every).alias("high"),
        F.count("*").over(every).alias("n"),
    )
    # Most buckets hold one item and end here, before anything else is computed for them.
    met = ids.where("first_id is not null and low <> high")
    if marks is not None:
        met = written(met.select("bucket", "id", "filed", "n")).join(marks, "id")
    met = met.select("bucket", F.struct("id", *carried, F.lit(0).alias("own")).alias("item"), "filed", "n")
    met = met.withColumn("head", F.min(F.when(F.col("filed"), F.col("item"))).over(every))

    def possible(a: str, b: str) -> Column:
        return (F.col(f"{a}.id") != F.col(f"{b}.id")) & fits(F.col(a), F.col(b))

    # Two rows are done with once they are compared; only fuller buckets are needed again.
    shared = written(met.where((F.col("n") > 2) | possible("head", "item")))

    def pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
        wanted = rows.where(possible(a, b))
        return wanted.select(F.least(f"{a}.id", f"{b}.id").alias("a"), F.greatest(f"{a}.id", f"{b}.id").alias("b")).distinct()

    def mixed(rows: DataFrame, links: DataFrame) -> DataFrame:
        """The rows of buckets that hold several groups, with the group of each item as ``component``."""
        rows = rows.select("bucket", "item", "filed", "n", F.col("item.id").alias("id")).join(connected_components(links), "id", "left")
        grouped = rows.select("bucket", "item", "filed", "n", F.coalesce("component", "id").alias("component"))
        ends = grouped.select("*", F.min("component").over(every).alias("low"), F.max("component").over(every).alias("high"))
        return written(ends.where("low <> high").drop("low", "high"))

    def across(rows: DataFrame) -> DataFrame:
        """Pairs of different groups in a bucket; two filed items meet once, in the order of their ids."""
        one = rows.where("filed").select("bucket", F.col("item").alias("one"), F.col("component").alias("c"))
        other = rows.select("bucket", F.col("item").alias("other"), F.col("component").alias("d"), F.col("filed").alias("both"))
        return pairs(one.join(other, "bucket").where("c <> d and (not both or one.id < other.id)"), "one", "other")

    compared = written(pairs(shared, "head", "item"))
    links = written(verify(compared))
    left = mixed(shared.where("n > 2"), links)
    if parts:
        crowded = left.where(F.col("n") > CROWD)
        items = crowded.select(F.col("item.id").alias("id"), "item", "component").distinct()
        rare = _rare_parts(parts(items.select("id")))

        def with_own(own: str) -> Column:
            return F.col("item").withField("own", F.expr(own).cast("int")).alias("item")

        placed = items.join(rare, "id").select("item", "component", "spare", F.posexplode("rare").alias("place", "part"))
        index = placed.where("part.n > 1 and place <= spare").select(F.col("part.part").alias("bucket"), with_own("place"), "component", F.lit(True).alias("filed"))
        few = rare.where("size(rare) <= spare").select("id", F.size("rare").alias("rare"))
        crowded = crowded.withColumn("id", F.col("item.id")).join(few, "id").select("bucket", with_own("rare"), "filed", "n", "component")
        # The item with the fewest rare parts is the most like all others.
        central = F.min(F.when(F.col("filed"), F.struct("item.own", "item", "component"))).over(every)
        crowded = written(crowded.withColumn("central", central))
        heads = crowded.where("component <> central.component").select("item", F.col("central.item").alias("head"))
        more = across(left.where(F.col("n") <= CROWD)).union(across(index)).union(pairs(heads, "head", "item"))
        more = written(more.distinct().join(compared, ["a", "b"], "left_anti"))
        links = written(links.union(verify(more)))
        compared = compared.union(more)
        left = mixed(crowded, links)
    return links.union(verify(written(across(left).join(compared, ["a", "b"], "left_anti"))))
