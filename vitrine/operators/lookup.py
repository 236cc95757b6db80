"""Left joins against a dimension table that handle both large dimensions and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
NUM_SALTS = 1024


class Dimension:
    """A lookup table that is unique on ``keys``. Its size is estimated once to choose the join strategy."""

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self._table = table
        self._keys = list(keys)
        size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
        self.is_empty = size_bytes is None
        self._small = self.is_empty or size_bytes <= broadcast_bytes

    def attach_to(self, df: DataFrame, spread_by: Sequence[Column | str]) -> DataFrame:
        """Left join the dimension onto ``df``; its columns are null where the join key is null or unmatched.

        A small dimension is broadcast. Otherwise the join is salted with a hash of the ``spread_by``
        columns, and each dimension row is replicated only to the salts that occur for its key.
        """
        if self._small:
            return df.join(broadcast(self._table), self._keys, "left")
        salted_df = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(NUM_SALTS)))
        salted_dimension = (
            salted_df.select(*self._keys, "_salt")
            .distinct()
            .join(self._table, self._keys)
        )
        return salted_df.join(salted_dimension, [*self._keys, "_salt"], "left").drop(
            "_salt"
        )

    def listed_among(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the dimension.

        The semi join is not salted, so ``df`` should have no hot keys. A small dimension is broadcast to avoid a shuffle.
        """
        keys = self._table.select(*self._keys)
        return df.join(
            broadcast(keys) if self._small else keys, self._keys, "left_semi"
        )
