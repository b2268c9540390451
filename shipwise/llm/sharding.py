"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked if they share a key, such as their text. Every document
starts in a random shard. In each round it looks at where the documents it is
linked with are, and asks to move to the shard with most of them. Two quotas
decide who may: as many move from a to b as from b to a, and more only while b
has room. Few rounds bring the links of a group into one shard, or into as few
as can hold the group.

Documents without links cost nothing to move. They fill up the shards in the
end, so that the numbers of documents differ by one at most.

All steps are DataFrame functions. The driver sees one number for each shard.
Documents are handled in places: groups of links of a bounded number of
documents, over which a very large group of copies is spread.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipwise.llm.work import small_side, stored

#: Rounds after which what has not settled stays where it is.
ROUNDS = 8
#: Places of a small table, and documents of one place in a large one, about.
PLACES, PLACE_ROWS = 1000, 50_000
#: A shard with a smaller share of its rows free counts as full.
LEAST_ROOM = 0.01


def _placed(docs: DataFrame, doc_id: str, links: list[str], shards: int, total: int) -> DataFrame:
    """Each document as one column with its links that others share, its place and a random shard."""
    parts = max(PLACES, total // PLACE_ROWS)
    names = [f"link{i}" for i in range(len(links))]
    keys = [F.when(F.col(link).isNotNull(), F.xxhash64(link)).alias(name) for link, name in zip(links, names)]
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(doc_id).alias("id"), *keys)
    for name in names:
        shared = rows.filter(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias(f"{name}_rows")).filter(f"{name}_rows > 1")
        rows = rows.join(small_side(stored(shared, "shared-links")), name, "left")
        rows = rows.withColumn(name, F.when(F.col(f"{name}_rows").isNotNull(), F.col(name)))
    draw = F.xxhash64("id", F.lit("start"))
    group = F.coalesce(*names)
    spread = F.ceil(F.coalesce(*(f"{name}_rows" for name in names)) * parts / total)
    place = F.coalesce(F.pmod(group, F.lit(parts)) * parts + F.pmod(draw, spread), F.pmod(draw, F.lit(parts)))
    return rows.select("doc", "id", *names, group.alias("group"), place.alias("place"), F.pmod(F.xxhash64(draw), F.lit(shards)).cast("int").alias("shard"))


def _wishes(linked: DataFrame, names: list[str], shards: int, room: list[int]) -> DataFrame:
    """``linked`` with the shard where each document would like to be, ``wish``.

    Shards with room for all linked documents that are elsewhere come first,
    then those that hold more of them. Ties are broken alike for all documents
    of a group. A shard without room is only wished for if none with room is
    better than the present one."""
    rows, votes = linked, []
    for name in names:
        held = linked.filter(F.col(name).isNotNull()).groupBy(name)
        held = held.agg(F.array(*(F.count_if(F.col("shard") == k) for k in range(shards))).alias(f"{name}_held"))
        rows = rows.join(small_side(stored(held, "links-by-shard")), name, "left")
        votes.append(F.coalesce(f"{name}_held", F.array_repeat(F.lit(0).cast("bigint"), shards)))
    rows = rows.withColumn("votes", reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), votes))
    # A document counts itself once, not once for each of its links.
    twice = sum((F.col(name).isNotNull().cast("int") for name in names), F.lit(-1))
    rows = rows.withColumn("votes", F.transform("votes", lambda n, k: n - F.when(k == F.col("shard"), twice).otherwise(0)))
    everywhere = F.aggregate("votes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    free = F.array(*map(F.lit, room))
    rank = lambda k: F.struct((F.get(free, k) >= everywhere - F.get("votes", k)).alias("fits"), F.get("votes", k).alias("votes"), F.xxhash64("group", k).alias("draw"))
    here = rank(F.col("shard"))
    options = [
        F.struct(F.when(rank(F.lit(k)) <= here, 0).otherwise(2 if room[k] else 1), rank(F.lit(k)), F.lit(k).alias("shard")) for k in range(shards)
    ]
    best = F.array_max(F.array(*options))
    wish = F.when(best["col1"] > 0, best["shard"]).otherwise(F.col("shard"))
    return rows.select(*linked.columns, wish.alias("wish"))


def _admitted(wishes: DataFrame, room: Column) -> DataFrame:
    """The places (shard, wish, place) whose documents may move; ``room``: free places of the shard wished for."""
    places = wishes.filter("shard <> wish").groupBy("shard", "wish", "place").agg(F.count(F.lit(1)).alias("n"))
    places = stored(places, "moves")
    flows = places.groupBy("shard", "wish").agg(F.sum("n").alias("n"))
    back = flows.select(F.col("wish").alias("shard"), F.col("shard").alias("wish"), F.col("n").alias("back"))
    flows = flows.join(back, ["shard", "wish"], "left").withColumn("swapped", F.least("n", F.coalesce("back", F.lit(0))))
    rest = F.col("n") - F.col("swapped")
    before = F.sum(rest).over(Window.partitionBy("wish").orderBy(rest.desc(), "shard")) - rest
    quota = F.col("swapped") + F.greatest(F.least(rest, room - before), F.lit(0))
    upto = F.sum("n").over(Window.partitionBy("shard", "wish").orderBy("place"))
    allowed = places.withColumn("upto", upto).join(flows.select("shard", "wish", quota.alias("quota")), ["shard", "wish"])
    return allowed.filter("upto <= quota").select("shard", "wish", "place")


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``number`` in their shard, from 0 on. A task numbers one place; places follow each other."""
    sizes = rows.groupBy("shard", "place").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("place")) - F.col("n")
    sizes = stored(sizes.select("shard", "place", before.alias("before")), "place-sizes")
    here = F.row_number().over(Window.partitionBy("shard", "place").orderBy("group", "id"))
    return rows.withColumn("here", here).join(small_side(sizes), ["shard", "place"]).withColumn("number", F.col("before") + F.col("here") - 1)


def _by_shard(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [found.get(k, 0) for k in range(shards)]


def balance_shards(docs: DataFrame, links: list[str], shards: int, doc_id: str = "doc_id", rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, its gapless number there.

    Documents with equal values in a column of ``links`` are linked; a null
    links nothing. Shards hold equally many documents or differ by one. A
    group larger than a shard is divided among as few as possible. Every row is
    placed, also one without id or one that repeats another. ``docs`` is read
    several times, so it should be a stored table of narrow rows. The numbers
    of a link's documents per shard are held in arrays, which suits up to a few
    hundred shards.
    """
    docs = docs.drop("shard", "slot")
    names = [f"link{i}" for i in range(len(links))]
    total = docs.count()
    full = [total // shards + (k < total % shards) for k in range(shards)]
    rows = stored(_placed(docs, doc_id, links, shards, max(1, total)), "placed")
    alone = rows.filter("group is null")
    linked = rows.filter("group is not null")
    for turn in range(rounds):
        free = [most - held for most, held in zip(full, _by_shard(linked, shards))]
        room = [n if n > most * LEAST_ROOM else 0 for n, most in zip(free, full)]
        wishes = _wishes(linked, names, shards, room)
        if turn >= 2:  # documents that would change places for ever do so no more if only half of them may move
            wishes = wishes.withColumn("wish", F.when(F.xxhash64("id", F.lit(turn)) % 2 == 0, F.col("wish")).otherwise(F.col("shard")))
        wishes = stored(wishes, "wishes")
        admitted = stored(_admitted(wishes, F.get(F.array(*map(F.lit, room)), F.col("wish"))), "admitted")
        if admitted.isEmpty():
            break
        moves = wishes.join(small_side(admitted.withColumn("moves", F.lit(True))), ["shard", "wish", "place"], "left")
        linked = stored(moves.withColumn("shard", F.when(F.col("moves"), F.col("wish")).otherwise(F.col("shard"))).select(*linked.columns), "linked")

    most = F.get(F.array(*map(F.lit, full)), F.col("shard"))
    linked = stored(_numbered(linked).withColumn("stays", F.col("number") < most), "numbered")
    stay = linked.filter("stays")
    held = _by_shard(stay, shards)
    # The others fill the shards one after the other.
    others = alone.unionByName(linked.filter("not stays").select(*alone.columns)).withColumn("shard", F.lit(0))
    number = F.col("number")
    shard, slot, start = F.lit(None).cast("int"), F.lit(None).cast("bigint"), 0
    for k in range(shards):
        end = start + full[k] - held[k]
        here = (number >= start) & (number < end)
        shard, slot, start = F.when(here, k).otherwise(shard), F.when(here, number - start + held[k]).otherwise(slot), end
    others = _numbered(others).select("doc", shard.alias("shard"), slot.alias("slot"))
    return stay.select("doc", "shard", F.col("number").alias("slot")).unionByName(others).select("doc.*", "shard", "slot")
