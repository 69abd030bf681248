"""Wide-column tables as long-format DataFrames of (row_key, family, qualifier, version, value).

A mutation log of Puts and delete markers is applied in bulk: the current
state of every cell is the newest Put version that no marker masks, whatever
the order of the log. Every step is an aggregation or an equi-join keyed by
cell, so a hot row spreads over its qualifiers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ranking
from eventide.session import scratch_path
from eventide.sources.tables import read_table

CELL = ["row_key", "family", "qualifier"]
COLUMNS = ["row_key", "family", "qualifier", "version", "value"]


def mutations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_mutations")


def put_versions(log: DataFrame) -> DataFrame:
    """One Put per cell and version: the one with the larger ``mutation_seq``."""
    puts = log.where(F.col("kind") == "Put")
    best = puts.groupBy(*CELL, "version").agg(F.max(F.struct("mutation_seq", "value")).alias("_p"))
    return best.select(*CELL, "version", F.col("_p.value").alias("value"))


def newest(cells: DataFrame) -> DataFrame:
    """The greatest version of every cell."""
    best = cells.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("_n"))
    return best.select(*CELL, F.col("_n.version").alias("version"), F.col("_n.value").alias("value"))


def _match(puts: DataFrame, markers: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join delete markers to the Puts with the same ``keys``; null matches null, as in grouping."""
    markers = markers.withColumnsRenamed({k: f"_m_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in keys])
    return puts.join(markers, same, how).drop(*[f"_m_{k}" for k in keys])


def drop_family_deletes(puts: DataFrame, log: DataFrame) -> DataFrame:
    """Puts not masked by a DeleteFamily of their row and family with a version >= theirs."""
    fam = (log.where(F.col("kind") == "DeleteFamily").groupBy("row_key", "family")
              .agg(F.max("version").alias("_fam_v")))
    joined = _match(puts, fam, ["row_key", "family"], "left")
    return joined.where(F.col("_fam_v").isNull() | (F.col("version") > F.col("_fam_v"))).drop("_fam_v")


def drop_column_deletes(puts: DataFrame, log: DataFrame) -> DataFrame:
    """Puts not masked by a Delete of their exact version or a DeleteColumn with a version >= theirs."""
    exact = log.where(F.col("kind") == "Delete").select(*CELL, "version").distinct()
    upto = (log.where(F.col("kind") == "DeleteColumn").groupBy(*CELL).agg(F.max("version").alias("_col_v")))
    kept = _match(_match(puts, exact, CELL + ["version"], "left_anti"), upto, CELL, "left")
    return kept.where(F.col("_col_v").isNull() | (F.col("version") > F.col("_col_v"))).drop("_col_v")


def apply_mutations(log: DataFrame) -> DataFrame:
    """Current state: the newest unmasked Put of every cell."""
    puts = put_versions(log)
    return newest(drop_column_deletes(drop_family_deletes(puts, log), log)).select(*COLUMNS)


def cells_apply_mutations(spark: SparkSession, base: str) -> DataFrame:
    return apply_mutations(mutations(spark, base))


def write_snapshot(state: DataFrame, view: str) -> str:
    """Store ``state`` in a new folder, then point the catalog view ``view`` at it; returns the folder.

    Readers of the view see the previous snapshot until the switch, which is one
    catalog change. Earlier folders stay, so queries that began on them can end.
    """
    spark = state.sparkSession
    folder = scratch_path(spark, "snapshot")
    state.write.parquet(folder)
    verb = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{verb} VIEW {view} AS SELECT * FROM parquet.`{folder}`")
    return folder


CELLS_APPLY_MUTATIONS_SQL = """
WITH p AS (SELECT row_key, family, qualifier, version, arg_max_null(value, mutation_seq) AS value
           FROM cell_mutations WHERE kind = 'Put' GROUP BY ALL),
f AS (SELECT row_key, family, max(version) AS fv FROM cell_mutations WHERE kind = 'DeleteFamily' GROUP BY ALL),
c AS (SELECT row_key, family, qualifier, max(version) AS cv FROM cell_mutations WHERE kind = 'DeleteColumn' GROUP BY ALL),
d AS (SELECT DISTINCT row_key, family, qualifier, version FROM cell_mutations WHERE kind = 'Delete'),
k AS (SELECT p.* FROM p
      LEFT JOIN f ON f.row_key IS NOT DISTINCT FROM p.row_key AND f.family IS NOT DISTINCT FROM p.family LEFT JOIN c ON c.row_key IS NOT DISTINCT FROM p.row_key AND c.family IS NOT DISTINCT FROM p.family
                  AND c.qualifier IS NOT DISTINCT FROM p.qualifier
      WHERE (fv IS NULL OR p.version > fv) AND (cv IS NULL OR p.version > cv)
        AND NOT EXISTS (SELECT 1 FROM d WHERE d.row_key IS NOT DISTINCT FROM p.row_key
                        AND d.family IS NOT DISTINCT FROM p.family
                        AND d.qualifier IS NOT DISTINCT FROM p.qualifier AND d.version = p.version))
SELECT row_key, family, qualifier, max(version) AS version, arg_max_null(value, version) AS value FROM k GROUP BY ALL
"""


def cells_put(spark: SparkSession, base: str) -> DataFrame:
    """Newest value of every cell from the Puts alone."""
    return newest(put_versions(mutations(spark, base))).select(*COLUMNS)


CELLS_PUT_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max_null(value, (version, mutation_seq)) AS value
FROM cell_mutations WHERE kind = 'Put' GROUP BY ALL
"""


def cells_get(spark: SparkSession, base: str, row_keys=("site#stats", "u0000000001"),
              column: tuple[str, str] | None = None) -> DataFrame:
    """Current cells of the given row keys, optionally one (family, qualifier) only."""
    log = mutations(spark, base).where(F.col("row_key").isin(list(row_keys)))
    out = apply_mutations(log)
    if column is not None:
        out = out.where((F.col("family") == column[0]) & (F.col("qualifier") == column[1]))
    return out


CELLS_GET_SQL = ("SELECT * FROM (" + CELLS_APPLY_MUTATIONS_SQL
                 + ") WHERE row_key IN ('site#stats', 'u0000000001')")


def cells_scan(spark: SparkSession, base: str, start: str = "u000", stop: str = "u001") -> DataFrame:
    """Current cells with ``start <= row_key < stop`` in UTF-8 byte order, numbered by ``ord``."""
    log = mutations(spark, base).where((F.col("row_key") >= start) & (F.col("row_key") < stop))
    ranked = ranking.rank_all(apply_mutations(log), [F.asc("row_key"), F.asc("family"), F.asc("qualifier")], "ord")
    return ranked.select("ord", *COLUMNS)


CELLS_SCAN_SQL = ("SELECT row_number() OVER (ORDER BY row_key, family, qualifier NULLS FIRST) AS ord, * FROM ("
                  + CELLS_APPLY_MUTATIONS_SQL + ") WHERE row_key >= 'u000' AND row_key < 'u001'")


def cells_delete_family(spark: SparkSession, base: str) -> DataFrame:
    """Every stored Put version left after applying the DeleteFamily markers."""
    log = mutations(spark, base)
    return drop_family_deletes(put_versions(log), log).select(*COLUMNS)


CELLS_DELETE_FAMILY_SQL = """
WITH p AS (SELECT row_key, family, qualifier, version, arg_max_null(value, mutation_seq) AS value
           FROM cell_mutations WHERE kind = 'Put' GROUP BY ALL),
f AS (SELECT row_key, family, max(version) AS fv FROM cell_mutations WHERE kind = 'DeleteFamily' GROUP BY ALL)
SELECT p.row_key, p.family, p.qualifier, p.version, p.value FROM p LEFT JOIN f ON f.row_key IS NOT DISTINCT FROM p.row_key AND f.family IS NOT DISTINCT FROM p.family
WHERE fv IS NULL OR p.version > fv
"""


def cells_delete_column(spark: SparkSession, base: str) -> DataFrame:
    """Newest Put per cell left after the Delete and DeleteColumn markers."""
    log = mutations(spark, base)
    return newest(drop_column_deletes(put_versions(log), log)).select(*COLUMNS)


CELLS_DELETE_COLUMN_SQL = """
WITH p AS (SELECT row_key, family, qualifier, version, arg_max_null(value, mutation_seq) AS value
           FROM cell_mutations WHERE kind = 'Put' GROUP BY ALL),
c AS (SELECT row_key, family, qualifier, max(version) AS cv FROM cell_mutations WHERE kind = 'DeleteColumn' GROUP BY ALL),
d AS (SELECT DISTINCT row_key, family, qualifier, version FROM cell_mutations WHERE kind = 'Delete'),
k AS (SELECT p.* FROM p LEFT JOIN c ON c.row_key IS NOT DISTINCT FROM p.row_key AND c.family IS NOT DISTINCT FROM p.family
                  AND c.qualifier IS NOT DISTINCT FROM p.qualifier
      WHERE (cv IS NULL OR p.version > cv)
        AND NOT EXISTS (SELECT 1 FROM d WHERE d.row_key IS NOT DISTINCT FROM p.row_key
                        AND d.family IS NOT DISTINCT FROM p.family
                        AND d.qualifier IS NOT DISTINCT FROM p.qualifier AND d.version = p.version))
SELECT row_key, family, qualifier, max(version) AS version, arg_max_null(value, version) AS value FROM k GROUP BY ALL
"""
