"""A many-to-one join that salts hot keys to keep partitions balanced under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from vitrine.session import get_shuffle_partitions

MAX_HOT_KEYS = 2**15
ROWS_PER_SALT = 64


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table whose ``copies`` column holds each key's row count in ``df``.

    Hot keys are salted in proportion to their row counts, using a hash of ``salt_by``. Only their key hashes are
    broadcast, up to ``MAX_HOT_KEYS``. A key beyond that limit holds at most ``1 / MAX_HOT_KEYS`` of the rows.
    """
    key_hash = xxhash64(*keys)
    num_salts = least(
        ceil(col("copies") / ROWS_PER_SALT),
        lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    key_counts = lookup.filter(col("copies") > ROWS_PER_SALT).select(
        key_hash.alias("key_hash"), "copies"
    )
    top_keys = key_counts.orderBy(desc("copies"), "key_hash").limit(MAX_HOT_KEYS)
    hot_keys = broadcast(
        top_keys.groupBy("key_hash").agg(F.max(num_salts).alias("salts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = (
            side.withColumn("key_hash", key_hash)
            .join(hot_keys, "key_hash", "left")
            .fillna(1, ["salts"])
        )
        return with_salt_counts.withColumn("salt", salt).drop("key_hash", "salts")

    salted = add_salt(df, pmod(xxhash64(*salt_by), "salts"))
    replicated_lookup = add_salt(
        lookup, explode(sequence(lit(0), col("salts") - 1))
    ).drop("copies")
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
