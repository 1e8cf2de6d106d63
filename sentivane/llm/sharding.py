"""Resharding a table by minimum-cost flow.

The files of a table are its old shards. Given the capacity of each new shard
in bytes, a minimum-cost flow finds how much each old shard passes on, so that
all capacities hold and the fewest bytes move. Old shard ``i`` and new shard
``i`` are the same place, so what stays there costs nothing.

What moves are blocks: runs of consecutive rows of a file. Rows are written
where they are read, each into the folder of its new shard, without a shuffle.
A file that becomes a shard as it is, with nothing added, is not rewritten.

Defined results for odd input: a null text has size 1; repeated rows and ids
are kept as they are; an empty table gives an empty layout. Columns of the
table named like the added ones (``shard``, ``slot``, ``size``) are not carried
over; all others are.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivane.session import run_dir

#: Most blocks that a plan deals out; bounds what the driver holds at any table size.
MAX_BLOCKS = 16_384

BLOCK = "file string, block long, shard int, first_slot long"


def cheapest_flow(supply: list[int], capacity: list[int], cost) -> dict[tuple[int, int], int]:
    """Bytes to send from each source to each target, at the least total cost.

    ``cost(i, j)`` is the price of one byte. Sends along the cheapest path that
    is left, again and again; a path may take back what was sent before.
    Capacities must cover the supply.
    """
    if sum(capacity) < sum(supply):
        raise ValueError("the new shards are too small for the table")
    flow: dict[tuple[int, int], int] = defaultdict(int)
    free = list(capacity)
    for source, amount in enumerate(supply):
        while amount:
            path, room = _cheapest_path(source, len(supply), free, flow, cost)
            sent = min([amount, room, *(flow[i, j] for i, j in path[1::2])])
            for k, edge in enumerate(path):
                flow[edge] += -sent if k % 2 else sent
            free[path[-1][1]] -= sent
            amount -= sent
    return {edge: sent for edge, sent in flow.items() if sent}


def flow_of_files(sizes: list[int], capacity: list[int], cost) -> dict[int, dict[int, int]]:
    """The bytes that each file sends to each shard, at the least total cost.

    Files with the same prices are one source of the flow. By default those are
    all files without a shard of their own, so that the network does not grow
    with the number of files. What such a source sends is then dealt to its files
    one after the other.
    """
    alike: dict[tuple, list[int]] = defaultdict(list)
    for i in range(len(sizes)):
        alike[tuple(cost(i, j) for j in range(len(capacity)))].append(i)
    prices, members = list(alike), list(alike.values())
    flow = cheapest_flow([sum(sizes[i] for i in own) for own in members], capacity, lambda g, j: prices[g][j])
    sent: dict[int, dict[int, int]] = defaultdict(dict)
    left = [sizes[own[0]] for own in members]
    at = [0] * len(members)
    for (g, j), amount in sorted(flow.items()):
        while amount:
            part = min(amount, left[g])
            if part:
                sent[members[g][at[g]]][j] = part
            amount, left[g] = amount - part, left[g] - part
            if not left[g] and at[g] + 1 < len(members[g]):
                at[g] += 1
                left[g] = sizes[members[g][at[g]]]
    return sent


def _cheapest_path(source: int, sources: int, free: list[int], flow, cost):
    """Edges from ``source`` to a target with room; every second one is taken back (Bellman-Ford)."""
    far = [float("inf")] * (sources + len(free))
    far[source], by = 0, {}
    senders = defaultdict(list)
    for (i, j), sent in flow.items():
        if sent:
            senders[j].append(i)
    queue = [source]
    while queue:
        node, after = queue.pop(0), []
        if node < sources:
            after = [(sources + j, far[node] + cost(node, j)) for j in range(len(free))]
        else:
            after = [(i, far[node] - cost(i, node - sources)) for i in senders[node - sources]]
        for other, price in after:
            if price < far[other]:
                far[other], by[other] = price, node
                queue.append(other)
    end = min((j for j in range(len(free)) if free[j]), key=lambda j: far[sources + j])
    path, node = [], sources + end
    while node != source:
        before = by[node]
        path.append((before, node - sources) if node >= sources else (node, before - sources))
        node = before
    return path[::-1], free[end]


def deal_blocks(blocks: list[tuple[int, int]], shares: dict[int, int]) -> list[int]:
    """A target for each ``(size, number)`` block, so that targets get about their share.

    The largest blocks go first, each to the target that still lacks most.
    """
    lacking = [(-share, target) for target, share in shares.items()]
    heapq.heapify(lacking)
    chosen = [0] * len(blocks)
    for size, number in sorted(blocks, reverse=True):
        lack, target = lacking[0]
        chosen[number] = target
        heapq.heapreplace(lacking, (lack + size, target))
    return chosen


def text_size(text: Column | str) -> Column:
    """UTF-8 bytes of a text (null: none) plus 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def reshard(spark: SparkSession, path: str, shards: int = 8, text_column: str = "text",
            weights: list[float] | None = None, slack: float = 0.0,
            cost=lambda i, j: int(i != j)) -> DataFrame:
    """Lay the Parquet table at ``path`` out in ``shards`` shards and return the new layout.

    ``weights`` are the new capacities in relation to each other, equal by
    default; each is raised by the share ``slack``, which saves moves where
    sizes may differ a little. The result has the table's columns, ``shard``, ``size`` and
    ``slot``, the row's place in its shard without gaps. It is read from the
    new files, one folder per shard, in the shared work folder, and from the
    files that need not change.
    """
    table = spark.read.parquet(path)
    row = F.col("_metadata.row_index")
    per_block = -(-max(table.count(), 1) // MAX_BLOCKS)
    block = F.floor(row / per_block)
    found = (table.groupBy(F.col("_metadata.file_path").alias("file"), block.alias("block"))
             .agg(F.sum(text_size(text_column)).alias("bytes"), F.count("*").alias("rows"))
             .orderBy("file", "block").collect())
    by_file: dict[str, list] = defaultdict(list)
    for r in found:
        by_file[r["file"]].append(r)
    supply = [sum(r["bytes"] for r in rows) for rows in by_file.values()]
    parts = weights or [1.0] * shards
    ends = [round(sum(supply) * sum(parts[:j + 1]) / sum(parts)) for j in range(shards)]
    capacity = [round((b - a) * (1 + slack)) for a, b in zip([0, *ends], ends)]
    sent = flow_of_files(supply, capacity, cost)
    givers = [sum(j in to for to in sent.values()) for j in range(shards)]
    plan, filled, kept = [], [0] * shards, []
    for i, (file, rows) in enumerate(by_file.items()):
        for r, shard in zip(rows, deal_blocks([(r["bytes"], n) for n, r in enumerate(rows)], sent[i])):
            plan.append((file, r["block"], shard, filled[shard]))
            filled[shard] += r["rows"]
        if len(sent[i]) == 1 and givers[next(iter(sent[i]))] == 1:
            kept.append(file)
    added = {"shard", "slot", "size"}
    # The table's own columns travel as one, so that their names do not matter.
    own = F.struct(*[F.col(f"`{c}`") for c in table.columns if c.lower() not in added])
    placed = (table.select(own.alias("own"), text_size(text_column).alias("size"), row.alias("row"), block.alias("block"),
                           F.col("_metadata.file_path").alias("file"))
              .join(F.broadcast(spark.createDataFrame(plan, BLOCK)), ["file", "block"])
              .withColumn("slot", F.col("first_slot") + F.col("row") - F.col("block") * per_block))
    folder = run_dir(spark, "shards")
    moved, stay = (placed.where(chosen).select("own.*", "size", "shard", "slot")
                   for chosen in (~F.col("file").isin(kept), F.col("file").isin(kept)))
    moved.write.partitionBy("shard").parquet(folder)
    layout = spark.read.schema(moved.schema).parquet(folder)
    return layout.unionByName(stay) if kept else layout
