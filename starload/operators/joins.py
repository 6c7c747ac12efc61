"""Many-to-one joins that handle data skew by salting hot keys."""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from starload.session import shuffle_partitions

# Only the most frequent keys are salted. Any other key has under 1/64 of the rows, and adaptive
# execution splits its partition if that is still too large for one task.
_MAX_SALTED_KEYS = 64
_SKETCH_COUNTERS = 4096
_SALT = "_salt"
_CELL = "_cell"
_ROWS_PER_CELL = 2_000_000
# Approximate size of a value in Parquet, used to compare a row count with a table's size in bytes.
_STORED_BYTES_PER_VALUE = 2


class HotKeys:
    """Top-k frequency sketches of a DataFrame's join keys, computed lazily in a single scan."""

    def __init__(self, rows: DataFrame, *keys: Sequence[str]) -> None:
        self.rows = rows
        self._keys = [tuple(columns) for columns in keys]

    @property
    def row_count(self) -> int:
        """The number of rows in the DataFrame."""
        return self._sketches[0]

    def salt_count(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets needed to spread a key's rows evenly across tasks."""
        total, *sketches = self._sketches
        top_keys = sketches[self._keys.index(tuple(keys))]
        num_tasks = shuffle_partitions(self.rows.sparkSession)
        salts = {
            key["item"]: math.ceil(2 * num_tasks * key["count"] / total)
            for key in top_keys
        }
        entries = ", ".join(
            f"{key}L, {count}" for key, count in salts.items() if count > 1
        )
        if not entries:
            return lit(1)
        return coalesce(
            try_element_at(expr(f"map({entries})"), xxhash64(*keys)), lit(1)
        )

    @cached_property
    def _sketches(self) -> Row:
        hashes = {f"key_{i}": xxhash64(*keys) for i, keys in enumerate(self._keys)}
        sketches = (
            f"approx_top_k({name}, {_MAX_SALTED_KEYS}, {_SKETCH_COUNTERS})"
            for name in hashes
        )
        (stats,) = (
            self.rows.withColumns(hashes).selectExpr("count(*)", *sketches).collect()
        )
        return stats


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    key_source: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one or a few rows per join key.

    Never forces a broadcast or materialises data. Unless either side is estimated to be within
    `spark.sql.autoBroadcastJoinThreshold`, hot keys in `rows` are detected and salted. Adaptive
    execution still broadcasts a table that turns out to be small, but only after shuffling `rows`.
    Spark greatly overestimates aggregate sizes, so `materialise` a small one to avoid that shuffle.

    `key_source` is a cheaper-to-scan DataFrame with the same key values as `rows`, or a `HotKeys`
    instance shared by chained lookups. With `null_safe`, null keys match each other.
    """
    _require_same_types(rows, table, keys)
    if not isinstance(key_source, HotKeys):
        key_source = HotKeys(rows if key_source is None else key_source, keys)
    if is_broadcastable(table) or is_broadcastable(key_source.rows):
        return _join(rows, table, keys, how, null_safe)

    num_salts = key_source.salt_count(keys)
    # Salt by partition ID: it is stable across task retries and also spreads identical rows.
    rows = _with_salt(rows, keys, spark_partition_id() % num_salts)
    table = _with_salt(table, keys, explode(sequence(lit(0), num_salts - 1)))
    return _join(rows, table, [_SALT, *keys], how, null_safe).drop(_SALT)


def lookup_join_all(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Apply a left `lookup_join` for each entry of `tables`, a mapping of join key to table.

    Two tables that are too large to broadcast share a single shuffle of `rows` when replicating
    them across tasks is cheaper than a second shuffle.
    """
    hot_keys = HotKeys(
        rows if key_source is None else key_source, *([key] for key in tables)
    )
    large_table_keys = [
        key for key, table in tables.items() if not is_broadcastable(table)
    ]
    joined, grid_tables = rows, {}
    if len(large_table_keys) > 1 and not is_broadcastable(hot_keys.rows):
        sizes = sorted((estimated_bytes(tables[key]), key) for key in large_table_keys)[
            -2:
        ]
        num_cells = max(
            shuffle_partitions(rows.sparkSession), hot_keys.row_count / _ROWS_PER_CELL
        )
        grid_size = math.ceil(math.sqrt(num_cells))
        shuffle_bytes = hot_keys.row_count * len(rows.columns) * _STORED_BYTES_PER_VALUE
        if (grid_size - 1) * sum(size for size, _ in sizes) < shuffle_bytes:
            grid_tables = {key: tables[key] for _, key in sizes}
            joined = _join_on_grid(rows, grid_tables, hot_keys, grid_size)
    for key, table in tables.items():
        if key not in grid_tables:
            joined = lookup_join(joined, table, [key], key_source=hot_keys)
    added_cols = (
        name for key, table in tables.items() for name in table.columns if name != key
    )
    return joined.select(*rows.columns, *added_cols) if grid_tables else joined


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a broadcastable table to one partition so it can be aggregated without a shuffle."""
    return table.coalesce(1) if is_broadcastable(table) else table


def _require_same_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    # Equal numbers of different types have different hashes, and so would get different salts.
    if any(dict(rows.dtypes)[key] != dict(table.dtypes)[key] for key in keys):
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")


def _join_on_grid(
    rows: DataFrame, tables: Mapping[str, DataFrame], hot_keys: HotKeys, grid_size: int
) -> DataFrame:
    """Left-join two tables on a square grid of partitions, hashing each join key to one axis.

    Input rows go to one cell; lookup rows are replicated along the other axis. Hot keys are salted
    across buckets. See Afrati and Ullman, "Optimizing joins in a map-reduce environment" (2010).
    """
    cell_id, replicated = lit(0), {}
    for (key, table), (stride, cross_stride) in zip(
        tables.items(), [(grid_size, 1), (1, grid_size)]
    ):
        _require_same_types(rows, table, [key])
        base_bucket = pmod(xxhash64(lit(key), key), lit(grid_size))
        num_salts = least(hot_keys.salt_count([key]), lit(grid_size))
        salt = pmod(xxhash64(lit(key), spark_partition_id(), *tables), num_salts)
        cell_id += (base_bucket + salt) % grid_size * stride
        start = (base_bucket + col(_SALT)) % grid_size * stride
        cell_ids = sequence(
            start, start + (grid_size - 1) * cross_stride, lit(cross_stride)
        ).cast("array<int>")
        salted = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
        replicated[key] = salted.withColumn(_CELL, explode(cell_ids)).drop(_SALT)
    rows = rows.withColumn(_CELL, cell_id.cast("int")).repartitionById(
        grid_size**2, col(_CELL)
    )
    for key, table in replicated.items():
        table = table.repartitionById(grid_size**2, col(_CELL))
        rows = _join(rows, table, [key, _CELL], "left", null_safe=False)
    return rows.drop(_CELL)


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def _with_salt(rows: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
    # Hash the salt with the keys so it alone resolves nearly all comparisons in a sort-merge join.
    return rows.withColumn(_SALT, salt).withColumn(_SALT, xxhash64(_SALT, *keys))
