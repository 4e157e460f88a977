"""Training shards of near equal size by best-fit-decreasing bin packing.

Documents with equal texts are one group and stay in one shard. Groups enter
by falling size, each into the shard with the least room that still holds it.
Groups of one size differ in nothing that matters here, so the driver packs
runs of sizes and counts: distinct sizes grow with the square root of the
bytes at most. Spark numbers the groups of a size and gives each its place in
a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.llm.tables import numbered, small_side
from clicklab.session import checkpoint_root


def pack(sizes: list[tuple[int, int]], capacity: int) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Best fit for (size, count) pairs by falling size: (bins, [(size, first, last, bin)]).

    ``first`` and ``last`` are the places of groups among those of their size.
    A group larger than ``capacity`` has a bin of its own.
    """
    room: list[tuple[int, int]] = []  # (room left, bin), sorted, so that the tightest fit is found by bisection
    bins, runs = 0, []
    for size, count in sizes:
        done = 0
        while done < count:
            at = bisect_left(room, (size, -1))
            if at < len(room):
                left, own = room.pop(at)
            else:
                left, own, bins = max(capacity, size), bins, bins + 1
            n = min(count - done, left // size)  # after one group the same bin is still the tightest
            runs.append((size, done, done + n - 1, own))
            insort(room, (left - n * size, own))
            done += n
    return bins, runs


def capacity_for(sizes: list[tuple[int, int]], shards: int) -> int:
    """The smallest capacity found by bisection that needs at most ``shards`` bins.

    Groups above it have bins of their own, and the others share what is left:
    with the k largest alone, it is at least the mean of the other bins.
    """
    rest = sum(s * n for s, n in sizes)
    largest = [s for s, n in sizes[:shards] for _ in range(min(n, shards))][: shards - 1]
    low = -(-rest // shards)
    for k, size in enumerate(largest, 1):
        rest -= size
        low = min(low, -(-rest // (shards - k)))
    low = max(low, 1)
    high = low
    while pack(sizes, high)[0] > shards:
        high += max(1, high // 64)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if pack(sizes, middle)[0] <= shards else (middle + 1, high)
    return high


def shard(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int | None = 8, capacity: int | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1. With ``capacity`` bytes a
    shard, as few shards as best fit finds are made; otherwise ``shards`` of
    nearly equal bytes; a group of equal texts above that has a shard of its
    own. ``slot`` numbers the rows of a shard from 0.

    Null texts count as empty, and all empty texts are one group. Repeated
    rows have places of their own in one shard. An empty table gives no rows.
    Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest")
    ).checkpoint()
    groups = rows.groupBy("size", "digest").agg((F.count("*") * F.first("size")).alias("weight")).checkpoint()
    sizes = [(r.weight, r["count"]) for r in groups.groupBy("weight").count().orderBy(F.desc("weight")).collect()]
    runs = pack(sizes, capacity or capacity_for(sizes, shards))[1]
    places = docs.sparkSession.createDataFrame(runs, "weight long, first long, last long, shard int")
    groups = numbered(groups, ["weight"], ["digest", "size"], "place")
    groups = groups.join(small_side(places), "weight").where("place between first and last").select("size", "digest", "shard")
    placed = rows.join(groups, ["size", "digest"]).drop("digest").checkpoint()
    return numbered(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
