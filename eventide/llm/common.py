"""Text rules and storage helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_path

# Characters between plain words: every ASCII character but digits and letters.
WORD_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# ASCII white space: space and the characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with only the letters A-Z lower-cased; text of ASCII alone takes the faster built-in."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def token_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, SPACES))).cast("long")


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else left to the planner."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage: later steps read the files, so a lost executor costs
    the rerun of a few tasks and not of everything before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batch: pa.RecordBatch, text: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of whole rows, each closed once its texts reach ``size`` bytes."""
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(batch[text]).to_pylist()):
        held += n or 0
        if held >= size:
            yield batch.slice(start, i + 1 - start)
            start, held = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
