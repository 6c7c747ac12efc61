"""SCD Type 2 star schema: each fact references the dealer version valid at the time of sale."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, isnull, last, sort_array
from pyspark.sql.types import StructType

from starload.model import SALE_ID_COLUMNS
from starload.operators.frames import union_all
from starload.operators.history import build_scd2_versions
from starload.operators.joins import estimated_bytes, lookup_join
from starload.operators.ordering import number_rows
from starload.operators.prefilter import prefilter_by_keys, split_by_keys
from starload.scratch import materialise
from starload.sources.catalog import ensure_schema
from starload.sources.rewrites import merge_into
from starload.sources.tables import VersionedTable
from starload.sources.watermark import CompletionMarkers
from starload.warehouse.layout import (
    DELIVERY,
    DateBlocks,
    cluster_by_token,
    filter_to_incoming_dates,
)

VERSION_KEY = "dealer_version_key"

_SALE_COLUMNS = (*SALE_ID_COLUMNS, "revenue", "units_sold")
_DEALER_DATE_KEYS = ["dealer_id", "date_id"]
# A version keeps its surrogate key as long as these columns are unchanged.
_VERSION_COLUMNS = ["dealer_id", "dealer_name", "valid_from"]
# Token arrays explode to many times their stored size, which Spark's estimates do not account for.
_LISTED_BYTES_PER_TASK = 2 * 2**20


class Scd2Star:
    """An SCD Type 2 dealer dimension and its fact table, registered in the catalog under `schema`.

    Also stores the delivered sales and an array of date tokens per delivery, dealer and name. This
    lets a late-arriving row rewrite a dealer's history without scanning the sales of other tokens.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        blocks: DateBlocks = DateBlocks(),
    ) -> None:
        ensure_schema(spark, schema, location)
        self.blocks = blocks
        self.dimension = VersionedTable(
            spark, f"{location}/dim_dealer_version", f"{schema}.dim_dealer_version"
        )
        self.fact = blocks.table(
            spark, f"{location}/fact_history", f"{schema}.fact_history"
        )
        self._sales = VersionedTable(
            spark, f"{location}/history_sales", partition_by=DELIVERY
        )
        self._names = VersionedTable(
            spark, f"{location}/dealer_names", partition_by=DELIVERY
        )
        # Snapshot of the version start tokens used to assign keys to the stored facts.
        self._fact_versions = VersionedTable(spark, f"{location}/fact_versions")
        self._loaded = CompletionMarkers(spark, f"{location}/_history_loaded")

    def read(self) -> DataFrame:
        """Return the facts joined to the name and validity range of their dealer version."""
        self._ensure_tables()
        facts = self.fact.read_by_name().drop(self.blocks.column)
        return lookup_join(
            facts, self.dimension.read_by_name().drop("dealer_id"), [VERSION_KEY]
        )

    def load(self, delivery_no: int, sales: DataFrame) -> None:
        """Load a delivery into the dimension, then the fact table. Idempotent per delivery."""
        self._ensure_tables()
        self._absorb(is_retry=True)
        if str(delivery_no) not in self._sales.partitions():
            clustered_sales = cluster_by_token(
                sales.select(*_SALE_COLUMNS, "dealer_name")
            )
            self._sales.overwrite_partition(delivery_no, clustered_sales)
            self._absorb(is_retry=False)

    def _absorb(self, is_retry: bool) -> None:
        """Merge the sales stored since the last completed load into the star schema."""
        if not (pending := self._sales.partitions(after_version=self._loaded.latest())):
            return
        is_incoming = col(DELIVERY).isin(*map(int, pending))
        all_names = self._listed_names().withColumn("has_arrived", is_incoming)
        parallelism = all_names.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            estimated_bytes(all_names) // _LISTED_BYTES_PER_TASK, parallelism
        )
        # Prefilter false positives are harmless: those dealers get their existing versions again.
        affected_names, _ = split_by_keys(
            all_names, all_names.filter("has_arrived"), ["dealer_id"]
        )
        versions = self._publish_versions(
            _explode_tokens(affected_names, num_partitions)
        )
        changed_keys = _with_valid_version(
            affected_names, versions, self._fact_versions.read(), num_partitions
        )
        sales = self._sales.read().withColumn("has_arrived", is_incoming)
        self._publish_facts(sales, changed_keys, is_retry)
        # Publish the snapshot last so that a retry can still detect facts with stale keys.
        version_starts = self.dimension.read().select(
            "dealer_id", "valid_from", VERSION_KEY
        )
        self._fact_versions.overwrite(version_starts)
        self._loaded.record(self._sales.version())

    def _listed_names(self) -> DataFrame:
        """Return the distinct `tokens` per delivery, dealer and name, including null names.

        Each delivery is aggregated once and the result is stored.
        """
        for delivery_no in map(
            int, self._sales.partitions().keys() - self._names.partitions().keys()
        ):
            sales = self._sales.read().filter(col(DELIVERY) == delivery_no)
            grouped = sales.dropna(subset=_DEALER_DATE_KEYS).groupBy(
                "dealer_id", "dealer_name"
            )
            tokens = sort_array(collect_set("date_id")).alias("tokens")
            self._names.overwrite_partition(delivery_no, grouped.agg(tokens))
        return self._names.read()

    def _publish_versions(self, dealer_dates: DataFrame) -> DataFrame:
        """Replace the given dealers' versions in the dimension and return them with their keys."""
        existing = self.dimension.read()
        rebuilt = build_scd2_versions(
            dealer_dates, "dealer_id", "dealer_name", "date_id"
        )
        joined = materialise(
            rebuilt.join(existing.drop("valid_to"), _VERSION_COLUMNS, "left")
        )
        next_key = (existing.agg(F.max(VERSION_KEY)).first()[0] or 0) + 1
        new_versions = number_rows(
            joined.filter(isnull(VERSION_KEY)), _VERSION_COLUMNS, VERSION_KEY, next_key
        )
        versions = (
            joined.dropna(subset=VERSION_KEY)
            .unionByName(new_versions)
            .select(existing.columns)
        )
        merge_into(self.dimension, versions, ["dealer_id"])
        return versions

    def _publish_facts(
        self, sales: DataFrame, changed_keys: DataFrame, is_retry: bool
    ) -> None:
        """Rewrite the facts for each (dealer, date) pair with new sales or a changed version."""
        incoming = sales.filter("has_arrived")
        null_keys = incoming.filter("dealer_id IS NULL OR date_id IS NULL").select(
            _DEALER_DATE_KEYS
        )
        keys = materialise(
            self.blocks.assign(union_all([changed_keys, null_keys.distinct()]))
        )
        known_keys = keys.filter("is_known IS NOT FALSE")
        existing = prefilter_by_keys(
            filter_to_incoming_dates(known_keys, sales.filter("NOT has_arrived")),
            known_keys,
            _DEALER_DATE_KEYS,
        )
        affected = incoming.unionByName(existing).select(*_SALE_COLUMNS)
        facts = lookup_join(
            affected, keys.drop("is_known"), _DEALER_DATE_KEYS, "inner", null_safe=True
        )
        # On retry, replace all keys: the failed attempt may have published facts for new ones too.
        merge_into(
            self.fact,
            facts,
            _DEALER_DATE_KEYS,
            keys if is_retry else known_keys,
            partitions=keys,
        )

    def _ensure_tables(self) -> None:
        def to_string_ddl(*names: str) -> str:
            return ", ".join(f"{name} string" for name in names)

        key_ddl = f"{VERSION_KEY} bigint"
        block_ddl = f"{self.blocks.column} int"
        for table, columns in [
            (self.dimension, [key_ddl, to_string_ddl(*_VERSION_COLUMNS, "valid_to")]),
            (
                self.fact,
                [
                    to_string_ddl(*SALE_ID_COLUMNS),
                    "revenue bigint, units_sold int",
                    key_ddl,
                    block_ddl,
                ],
            ),
            (self._fact_versions, [to_string_ddl("dealer_id", "valid_from"), key_ddl]),
        ]:
            table.ensure_exists(StructType.fromDDL(", ".join(columns)))


def _explode_tokens(df: DataFrame, num_partitions: int) -> DataFrame:
    """Explode `tokens` into rows, partitioned by dealer to avoid later per-dealer shuffles."""
    by_dealer = df.repartition(num_partitions, "dealer_id")
    return by_dealer.withColumn("date_id", explode("tokens")).drop("tokens")


def _with_valid_version(
    dealer_names: DataFrame,
    rebuilt_versions: DataFrame,
    stored_versions: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Return the version key of each (dealer, date) pair that is incoming or has changed version.

    `is_known` flags pairs seen in an earlier delivery. Dealers not in `dealer_names` are excluded.
    """
    version_starts = (
        df.selectExpr(
            "dealer_id", "array(valid_from) AS tokens", f"{VERSION_KEY} AS {key}"
        )
        for key, df in [
            (VERSION_KEY, rebuilt_versions),
            ("stored_key", stored_versions),
        ]
    )
    key_columns = (VERSION_KEY, "stored_key")
    window = Window.partitionBy("dealer_id").orderBy("date_id")
    return (
        _explode_tokens(
            union_all(
                [
                    dealer_names.select("dealer_id", "tokens", "has_arrived"),
                    *version_starts,
                ]
            ),
            num_partitions,
        )
        .withColumn("is_known", ~col("has_arrived"))
        .groupBy(*_DEALER_DATE_KEYS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("has_arrived", "is_known", *key_columns)
            )
        )
        .withColumns(
            {key: last(key, ignorenulls=True).over(window) for key in key_columns}
        )
        .filter(
            f"has_arrived OR (is_known AND {VERSION_KEY} IS DISTINCT FROM stored_key)"
        )
        .select(*_DEALER_DATE_KEYS, VERSION_KEY, "is_known")
    )
