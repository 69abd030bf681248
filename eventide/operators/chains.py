"""Self-anchored timers as distributed chain walks.

A timer whose next deadline depends on when the previous one fired (report
10 s after the first event following the last report, alert 1 s after a rise
unless a fall comes first) is a chain: from each anchor the next anchor is
the first node strictly after ``anchor + delay``. Folding such a chain row by
row would put a whole key in one task.

Here the successor of every node is found with one ordered prefix scan, and
the nodes reachable from each key's start are found by *pointer doubling*:
level ``k`` maps a node to the node ``2^k`` steps ahead, built by joining
level ``k - 1`` with itself. Walking the levels from the highest down adds
every reachable node in ``O(log chain length)`` joins. Each level is
checkpointed, which keeps plans small and makes the walk survive lost
executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.session import checkpoint_dir


def first_after(nodes: DataFrame, probes: DataFrame, keys: list[str], node_value: str, probe_value: str,
                payload: Column, out: str = "_next") -> DataFrame:
    """For each probe, the smallest node of its key whose value is strictly greater.

    ``payload`` is a struct expression over node columns, ordered so that its
    first field is the node value; the probe gets the minimum such struct
    among nodes with a greater value, or null.
    """
    n = nodes.select(*keys, (-F.col(node_value)).alias("_neg"), F.lit(1).alias("_tag"),
                     payload.alias("_pl"), F.lit(None).cast("long").alias("_pid"))
    # probe ids are assigned once and checkpointed, so both uses below agree
    checkpoint_dir(probes.sparkSession)
    probes_i = probes.withColumn("_pid", F.monotonically_increasing_id()).checkpoint(eager=True)
    p = probes_i.select(*keys, (-F.col(probe_value)).alias("_neg"), F.lit(0).alias("_tag"),
                        F.lit(None).cast(n.schema["_pl"].dataType).alias("_pl"), "_pid")
    both = n.unionByName(p)
    scanned = scan.running(both, keys, ["_neg", "_tag"], [scan.Running(out, "min", F.col("_pl"))])
    found = scanned.where(F.col("_tag") == 0).select("_pid", out)
    return probes_i.join(found, "_pid", "left").drop("_pid")


def walk(nodes: DataFrame, starts: DataFrame, keys: list[str], node_id: str = "id",
         next_id: str = "next_id") -> DataFrame:
    """All nodes reachable from the start nodes by following ``next_id`` (starts included).

    ``nodes`` holds ``keys``, ``node_id`` and ``next_id`` (null at a chain's
    end); ``starts`` holds ``keys`` and ``node_id``. Returns ``keys`` and ``node_id``.
    """
    checkpoint_dir(nodes.sparkSession)
    level = (nodes.where(F.col(next_id).isNotNull())
                  .select(*keys, F.col(node_id).alias("_from"), F.col(next_id).alias("_to"))
                  .checkpoint(eager=True))
    levels = [level] if not level.isEmpty() else []
    while levels:
        a, b = level.alias("a"), level.alias("b")
        cond = reduce(lambda x, y: x & y, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
                      + [F.col("a._to") == F.col("b._from")])
        level = (a.join(b, cond, "inner")
                  .select(*[F.col(f"a.{k}").alias(k) for k in keys], F.col("a._from").alias("_from"),
                          F.col("b._to").alias("_to"))
                  .checkpoint(eager=True))
        if not level.isEmpty():
            levels.append(level)
        else:
            break
    reached = starts.select(*keys, F.col(node_id).alias("_from")).checkpoint(eager=True)
    for lv in reversed(levels):
        r, j = reached.alias("r"), lv.alias("j")
        cond = reduce(lambda x, y: x & y, [F.col(f"r.{k}").eqNullSafe(F.col(f"j.{k}")) for k in keys]
                      + [F.col("r._from") == F.col("j._from")])
        jumped = r.join(j, cond, "inner").select(*[F.col(f"r.{k}").alias(k) for k in keys],
                                                 F.col("j._to").alias("_from"))
        reached = reached.unionByName(jumped).checkpoint(eager=True)
    return reached.withColumnRenamed("_from", node_id)
