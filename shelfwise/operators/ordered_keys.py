"""Integer surrogate keys that reduce shuffle size for pairs and paths, which far outnumber ids."""

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from shelfwise.functions.numeric import sum_or_zero
from shelfwise.operators.ids import with_32_bit_keys
from shelfwise.operators.numbering import add_sorted_row_numbers
from shelfwise.storage.scratch import materialize

MAX_BROADCAST_BYTES = 128 << 20


class OrderedKeys:
    """An order-preserving 32-bit key for each distinct value of a single-column table."""

    def __init__(self, ids: DataFrame):
        numbered = add_sorted_row_numbers(ids.toDF("_id").distinct(), ["_id"], per=[])
        self.table = materialize(with_32_bit_keys(numbered.toDF("_id", "id_key")))

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` with their keys, dropping rows with unknown ids."""
        return _map_columns(df, columns, self.table.select("_id", "id_key"))

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the keys in ``columns`` with their ids."""
        return _map_columns(df, columns, self.table.select("id_key", "_id"))

    def decode_in_place(self, df: DataFrame, column: str) -> DataFrame:
        """Decode without a shuffle if the ids can be broadcast. Use when rows far outnumber ids."""
        broadcast_ids = self.broadcast()
        if broadcast_ids is None:
            return self.decode(df, column)

        @arrow_udf(self.table.schema["_id"].dataType)
        def lookup_ids(keys: pa.Array) -> pa.Array:
            return broadcast_ids.value.take(keys)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the ids.
        return df.withColumn(column, lookup_ids.asNondeterministic()(column))

    def broadcast(self) -> Broadcast | None:
        """Broadcast the ids as an Arrow array indexed by key, or return None if it is too large."""
        size_bytes = sum_or_zero(expr("octet_length(string(_id)) + 4L"))
        if self.table.agg(size_bytes).first()[0] > MAX_BROADCAST_BYTES:
            return None
        ids = self.table.toArrow().sort_by("id_key")["_id"].combine_chunks()
        return self.table.sparkSession.sparkContext.broadcast(ids)


def with_keys(cells: DataFrame, column: str) -> tuple[DataFrame, OrderedKeys]:
    """Encode the ids in ``column`` and return the materialized cells with the key mapping."""
    keys = OrderedKeys(cells.select(column))
    return materialize(keys.encode(cells, column)), keys


def _map_columns(
    df: DataFrame, columns: tuple[str, ...], mapping: DataFrame
) -> DataFrame:
    for column in columns:
        joined = df.join(mapping.toDF(column, "_new"), column)
        df = joined.withColumn(column, col("_new")).select(*df.columns)
    return df
