"""Sharding by balanced label propagation.

Documents that share a text are linked through their group. All start in evenly filled shards. In each
round a group looks where most of its members are, and members elsewhere want to move there. Rows move
in rings of shards: each shard of a ring gives one row to the next, so every shard keeps its number of
rows exactly. An unlinked document can close any ring. Rounds go on until none finds a ring. A group
larger than a shard fills one after another.

Members of a group are alike, and so are unlinked documents. The rounds therefore only count how many
are in each shard, and the rows are dealt out once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.llm.text import documents, row_id, stored

SHARDS = 24
ROWS_PER_PART = 100_000
MEMBERS_PER_PART = 1000
FREE, STAYS = -1, -2  # in place of a wanted shard


def numbered(rows: DataFrame, keys: list[str], name: str, parts: int, by: str = "row_id", size: str | None = None) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in `parts` parts per key, so no task gets a whole key.

    With a column `size`, a row takes as many numbers as it says, and `name` is the first of them.
    """
    taken = F.col(size) if size else F.lit(1)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(parts)))
    counts = rows.groupBy(*keys, "part").agg(F.sum(taken).alias("count"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy(*keys, "part").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum(taken).over(earlier), F.lit(0))
    return rows.withColumn("own", own).join(counts, [*keys, "part"]).withColumn(name, F.col("own") + F.col("offset")).drop("own", "offset", "part")


def way_back(start: int, end: int, demand: dict[tuple[int, int], int], free: dict[int, int]) -> list[tuple[int, int, int]]:
    """Steps (shard, wanted shard or FREE, next shard) from `start` to `end`; empty if there is no way.

    Prefers the shortest way of linked rows alone. Otherwise an unlinked row takes the last step.
    """
    before: dict[int, int] = {start: start}
    queue = [start]
    for shard in queue:
        for source, wanted in demand:
            if source == shard and wanted not in before and demand[source, wanted]:
                before[wanted] = shard
                queue.append(wanted)
    last = end if end in before else next((s for s in queue if free.get(s)), None)
    if last is None:
        return []
    steps = [] if last == end else [(last, FREE, end)]
    while last != start:
        steps.append((before[last], last, last))
        last = before[last]
    return steps


def plan_moves(demand: dict[tuple[int, int], int], free: dict[int, int]) -> tuple[dict[tuple[int, int], int], dict[int, int]]:
    """How many rows of each (shard, wanted shard) move, and how many unlinked rows each shard holds then.

    All moves form rings, so row counts do not change.
    """
    left, room = dict(demand), dict(free)
    for shard, wanted in sorted(demand, key=lambda d: (-demand[d], d)):
        while left[shard, wanted] and (steps := way_back(wanted, shard, left, room)):
            steps.append((shard, wanted, wanted))
            n = min(room[s] if w == FREE else left[s, w] for s, w, _ in steps)
            for s, w, new in steps:
                if w == FREE:
                    room[s] -= n
                    room[new] = room.get(new, 0) + n
                else:
                    left[s, w] -= n
    return {d: n - left[d] for d, n in demand.items() if n > left[d]}, room


def with_wanted(spread: DataFrame, full: set[int], turn: int) -> DataFrame:
    """Add to the parts (link, shard, n) of groups the shard `wanted`: that of the largest part outside `full` shards.

    Equal parts are ordered anew in each `turn`, so that about as many rows want to go one way as the other.
    """
    has_room = ~F.col("shard").isin(*full) if full else F.lit(True)
    votes = spread.withColumn("vote", F.struct("n", has_room.alias("has_room"), F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), "shard"))
    best = F.max(F.when(F.col("vote.has_room"), F.col("vote"))).over(Window.partitionBy("link"))  # at most one part for each shard
    wanted = F.when(F.col("vote") < F.col("best"), F.col("best.shard")).otherwise(STAYS)
    return votes.withColumn("best", best).withColumn("wanted", wanted).drop("vote", "best")


def moved_parts(parts: DataFrame, moves: dict[tuple[int, int], int], tasks: int) -> DataFrame:
    """The parts (link, members, shard, n) after so many rows of each (shard, wanted) have moved."""
    table = parts.sparkSession.createDataFrame([(*d, n) for d, n in moves.items()], "shard int, wanted int, moves long")
    placed = numbered(parts, ["shard", "wanted"], "first", tasks, "link", "n").join(F.broadcast(table), ["shard", "wanted"], "left")
    gone = F.greatest(F.lit(0), F.least("n", F.coalesce("moves", F.lit(0)) - F.col("first")))
    placed = placed.withColumn("gone", gone)
    both = F.array(F.struct("shard", (F.col("n") - F.col("gone")).alias("n")), F.struct(F.col("wanted").alias("shard"), F.col("gone").alias("n")))
    return placed.select("link", "members", F.inline(both)).where("n > 0").groupBy("link", "members", "shard").agg(F.sum("n").alias("n"))


def gathered(parts: DataFrame, free: dict[int, int], tasks: int) -> tuple[DataFrame, dict[int, int]]:
    """Bring the parts of groups together until no ring of moves is left; also the unlinked rows of each shard.

    Every move brings more rows of a group together, so the rounds come to an end.
    """
    whole = []
    full: set[int] = set()
    moved, turn = False, 0
    while True:
        wants = with_wanted(parts.where("n < members"), full, turn)
        demand = {(r.shard, r.wanted): r.n for r in wants.where(F.col("wanted") != STAYS).groupBy("shard", "wanted").agg(F.sum("n").alias("n")).collect()}
        turn += 1
        if demand:
            moves, free = plan_moves(demand, free)
            full = full | {wanted for _, wanted in demand} - {wanted for _, wanted in moves}
            if moves:
                whole.append(parts.where("n = members"))
                parts, moved = stored(moved_parts(wants, moves, tasks), "sharding"), True
        elif moved:
            full, moved = set(), False  # rows that have moved since may have made new rings possible
        else:
            break
    for table in whole:
        parts = parts.union(table.select(*parts.columns))
    return parts, free


def balanced_shards(rows: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """Place the rows (row_id, link) in shards, rows of one `link` together as far as sizes allow.

    Returns a stored table with `shard` (from 0). Shards differ by one row at most. Rows with a null
    link are not linked. Links are binary and not empty.
    """
    rows = stored(rows, "sharding")
    n = rows.count()
    tasks = n // ROWS_PER_PART + 1
    # Tables by link are stored before they are joined, so that Spark can split the rows of a very common text.
    size = stored(rows.where("link is not null").groupBy("link").agg(F.count("*").alias("members")).where("members > 1"), "sharding")
    state = numbered(rows.withColumn("all", F.lit(0)), ["all"], "place", tasks * n_shards)
    state = state.join(size, "link", "left").select(*rows.columns, "members", (F.col("place") % n_shards).cast("int").alias("shard"))
    state = stored(state, "sharding")
    free = {r.shard: r["count"] for r in state.where("members is null").groupBy("shard").count().collect()}
    parts = state.where("members is not null").groupBy("link", "members", "shard").agg(F.count("*").alias("n"))
    parts, free = gathered(stored(parts, "sharding"), free, tasks)

    ends = parts.withColumn("end", F.sum("n").over(Window.partitionBy("link").orderBy("shard")))
    ends = stored(ends.groupBy("link").agg(F.collect_list(F.struct("end", "shard")).alias("ends")), "sharding")
    group = F.when(F.col("members").isNotNull(), F.col("link")).otherwise(F.lit(b""))
    placed = numbered(state.drop("shard").withColumn("group", group), ["group"], "place", n // MEMBERS_PER_PART + 1).join(ends, "link", "left")
    total, free_ends = 0, []
    for shard, held in sorted(free.items()):
        total += held
        free_ends.append(F.struct(F.lit(total).cast("long").alias("end"), F.lit(shard).alias("shard")))
    found = F.coalesce("ends", F.array(*free_ends)) if free_ends else F.col("ends")
    shard = F.array_min(F.filter(found, lambda e: e["end"] > F.col("place")))["shard"]
    return stored(placed.select(*rows.columns, shard.alias("shard")), "sharding")


def shard_table(docs: DataFrame, n_shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot (gapless from 0 in each shard) of every row of a Parquet table; equal texts are linked.

    `size` is the text's UTF-8 bytes plus 8 for the row. Null texts have no bytes, the checksum of an
    empty text, and no link.
    """
    slim = docs.select(row_id(docs).alias("row_id"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = slim.select(
        "row_id",
        "id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("link"),
    )
    placed = balanced_shards(rows, n_shards)
    slots = numbered(placed, ["shard"], "slot", placed.count() // (n_shards * ROWS_PER_PART) + 1)
    return slots.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, copies of a text together as far as that allows."""
    shards = shard_table(documents(spark, folder))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
