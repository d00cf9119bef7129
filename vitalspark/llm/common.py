"""Small helpers that the text operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.session import new_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BITS_PER_KEY = 4
FILTER_WORDS = 1 << 18, 1 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """The fold (0 to ``folds - 1``) that a row's id puts it in, the same on every run."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps never recompute it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def balanced_sample(rows: DataFrame, id_column: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all rows of rarer ones), chosen by a hash of the id.

    Only the count per label reaches the driver. Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    unit = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(unit < F.element_at(shares, F.col(label)))


def _bits(key: Column) -> Column:
    """The bits that a key sets in its 64-bit block, at positions taken from a second hash."""
    h, one = F.xxhash64(F.lit("bits"), key), F.lit(1).cast("bigint")
    places = [F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_PER_KEY)]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), [F.call_function("shiftleft", one, place) for place in places])


def possible_members(rows: DataFrame, members: DataFrame, key: str, blocks: int | None = None) -> DataFrame:
    """The rows whose ``key`` may be among those of ``members``: all that are, and few others.

    A blocked Bloom filter of ``blocks`` 64-bit words is broadcast. By default there is a word for every eight
    rows of ``members``, within ``FILTER_WORDS``, so the broadcast is bounded; beyond that, more other rows pass.
    """
    if blocks is None:
        blocks = min(max(FILTER_WORDS[0], 1 << (members.count() // 8).bit_length()), FILTER_WORDS[1])
    block = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks))
    words = members.groupBy(block.alias("_block")).agg(F.bit_or(_bits(F.col(key))).alias("_word"))
    joined = rows.withColumn("_block", block).join(F.broadcast(words), "_block")
    return joined.where(F.col("_word").bitwiseAND(_bits(F.col(key))) == _bits(F.col(key))).drop("_block", "_word")
