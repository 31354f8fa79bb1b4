"""Sites that together reach the most: each next one adds more than any other could.

Choosing one site at a time takes as many passes as there are sites.  But a site
only takes targets from sites whose boxes overlap its own.  So the map is cut
into parts as wide as that reaches, and in each pass every site is chosen that
beats all others in its own and the adjoining parts.  Sorted by what they add,
the sites are those that a choice one by one would give, in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.config import Reach
from cellwise.operators.neighbourhood import anchors_with_sums, box_join


def best_sites(cells: DataFrame, reach: Reach, k: int, worth: str = "VIOLATIONS") -> DataFrame:
    """``rank, GEO_INDEX, reached, reached_total`` of up to ``k`` cells.

    ``cells`` has ``GEO_INDEX, GEO_LAT, GEO_LON`` and ``worth``; each cell is a target and a possible site, which
    reaches the cells in the box around it.  Equal sites are taken by their index.  Choosing ends when nothing is left.
    Only the sites chosen reach the driver.
    """
    spark = cells.sparkSession
    part = [F.floor(F.col("GEO_LAT") / (reach.north + reach.south)).alias("y"), F.floor(F.col("GEO_LON") / (reach.west + reach.east)).alias("x")]
    sites = cells.select("GEO_INDEX", "GEO_LAT", "GEO_LON", *part).checkpoint()
    targets = cells.select(F.col("GEO_INDEX").alias("cell"), "GEO_LAT", "GEO_LON", F.col(worth).cast("long").alias("worth")).checkpoint()
    around = F.array(*[F.struct((F.col("y") + i).alias("y"), (F.col("x") + j).alias("x")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    chosen: list[tuple[int, int]] = []
    while True:
        scored = anchors_with_sums(sites, targets, reach, {"reached": F.col("worth")}).where("reached > 0")
        place = F.struct("reached", (-F.col("GEO_INDEX")).alias("first"), "GEO_LAT", "GEO_LON")
        leaders = scored.groupBy("y", "x").agg(F.max(place).alias("own")).checkpoint()
        most = leaders.agg(F.max("own.reached")).first()[0]
        if most is None or sum(reached > most for reached, _ in chosen) >= k:
            break
        rivals = leaders.select(F.inline(around), "own").groupBy("y", "x").agg(F.max("own").alias("rival"))
        winners = leaders.join(rivals, ["y", "x"]).where("own = rival").select("own.*").orderBy(F.desc("reached"), F.desc("first")).limit(k).collect()
        chosen += [(w.reached, w.first) for w in winners]
        near = spark.createDataFrame([(-w.first, w.GEO_LAT, w.GEO_LON) for w in winners], "GEO_INDEX long, GEO_LAT double, GEO_LON double")
        targets = targets.join(box_join(near, targets, reach).select("cell").distinct(), "cell", "left_anti").checkpoint()
    total, rows = 0, []
    for rank, (reached, first) in enumerate(sorted(chosen, reverse=True)[:k], 1):
        total += reached
        rows.append((rank, -first, reached, total))
    return spark.createDataFrame(rows, "rank int, GEO_INDEX long, reached long, reached_total long")
