"""Mapping dealer ids to master records by probabilistic record linkage.

Each distinct raw dealer id is a record. Record pairs are compared on ids, names, branches and
selling periods. There are no labels, so the match weights are learned from the candidate pairs
themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    length,
    levenshtein,
    lit,
    min_by,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    unix_date,
    upper,
    when,
    xxhash64,
)

from starload.analytics.identities import is_valid_id, name_match_key
from starload.functions.sales import sale_date
from starload.functions.text import empty_to_null
from starload.operators.components import find_connected_components
from starload.operators.frames import union_all, union_with_label
from starload.operators.joins import lookup_join
from starload.operators.linkage import with_match_probability
from starload.operators.similarity import find_similar_pairs
from starload.scratch import checkpoint, materialise
from starload.session import shuffle_partitions

# Each pair belongs to one of four latent classes: two spellings of an id, an id and a typo of it,
# the old and new ids of one business, or two unrelated businesses. These are the expected rates of
# each comparison outcome per class, used to initialise the model.
EXPECTED_RATES = {
    "id": {
        "same": (0.98, 0.001, 0.001, 0.0001),
        "same_number": (0.018, 0.25, 0.25, 0.02),
        "near": (0.001, 0.748, 0.049, 0.05),
        "other": (0.001, 0.001, 0.70, 0.93),
    },
    "name": {
        "same": (0.95, 0.95, 0.85, 0.50),
        "near": (0.03, 0.049, 0.14, 0.40),
        "other": (0.02, 0.001, 0.01, 0.10),
    },
    "branches": {
        "most": (0.60, 0.65, 0.93, 0.01),
        "some": (0.25, 0.30, 0.06, 0.04),
        "few": (0.10, 0.049, 0.009, 0.25),
        "none": (0.05, 0.001, 0.001, 0.70),
    },
    "period": {
        "stray": (0.80, 0.90, 0.005, 0.05),
        "within": (0.12, 0.07, 0.005, 0.35),
        "adjoining": (0.04, 0.02, 0.98, 0.05),
        "other": (0.04, 0.01, 0.01, 0.55),
    },
}
# A record is labelled 'stray' if its period falls within that of a record with at least this many
# times its sales.
_OUTLIER_FACTOR = 5
_MAX_PERIOD_GAP_DAYS = 180
# Sale dates before this are placeholders.
_MIN_SALE_DATE = "1901-01-01"
# Blocks that remain oversized are split into tiles of about this size. Does not affect results.
_RECORDS_PER_TILE = 128


def resolve_dealer_masters(
    sales: DataFrame,
    dealers: DataFrame,
    threshold: float = 0.9,
    max_block_size: int = 16,
) -> DataFrame:
    """Map each valid dealer id in the sales or the dealer dimension to its master record.

    Records with a match probability of at least `threshold` are clustered transitively. The
    master is the record with the most sales. `match_probability` is the highest among a record's
    accepted matches, or null if it has none. Blocks with more than `max_block_size` records are
    subdivided before comparison.
    """
    evidence = materialise(_build_match_evidence(sales, dealers))
    records = materialise(_summarise_records(evidence))
    names = evidence.select("name").dropna().distinct()
    similar_names = materialise(find_similar_pairs(names).drop("distance"))
    pairs = materialise(
        _candidates(
            _assign_blocks(evidence, records, similar_names), evidence, max_block_size
        )
    )
    scored = with_match_probability(
        checkpoint(_compare(pairs, evidence, records)), EXPECTED_RATES
    )
    return _assign_masters(
        records, scored.filter(col("match_probability") >= threshold)
    )


def _normalise_id(name: str) -> Column:
    return upper(trim(name))


def _extract_id_number(name: str) -> Column:
    return empty_to_null(regexp_extract(name, "[1-9][0-9]*", 0))


def _build_match_evidence(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Aggregate sale counts and date ranges per record, name and branch, and add dimension names."""
    valid_date = when(sale_date() >= _MIN_SALE_DATE, sale_date())
    sales_stats = sales.groupBy("dealer_id", "dealer_name", "branch_id").agg(
        count("*").alias("rows"),
        F.min(valid_date).alias("first"),
        F.max(valid_date).alias("last"),
    )
    dimension_names = dealers.select("dealer_id", "dealer_name", lit(0).alias("rows"))
    branch = when(is_valid_id("branch_id"), _normalise_id("branch_id"))
    return (
        union_all([sales_stats, dimension_names])
        .filter(is_valid_id("dealer_id"))
        .withColumns({"name": name_match_key("dealer_name"), "branch": branch})
        .drop("branch_id")
    )


def _summarise_records(evidence: DataFrame) -> DataFrame:
    """Return each record's sale count, date range and most recently used name."""
    name_variants = evidence.groupBy("dealer_id", "dealer_name", "name").agg(
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    latest_name_expr = (
        "max(struct(last, rows, dealer_name)) FILTER (WHERE name IS NOT NULL)"
    )
    return name_variants.groupBy("dealer_id").agg(
        F.sum("rows").alias("sale_rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        expr(latest_name_expr)["dealer_name"].alias("dealer_name"),
    )


def _master_sort_key() -> Column:
    """Return a sort key that orders records by descending sale count, then by id."""
    return expr("struct(-sale_rows AS rank, dealer_id)")


def _assign_blocks(
    evidence: DataFrame, records: DataFrame, similar_names: DataFrame
) -> DataFrame:
    """Assign each record to blocks keyed by its id, the numeric part of its id, and its names.

    Records are also added to the blocks of similar names, flagged `is_guest`, so that they are
    compared with the records that have those names.
    """
    name_blocks = (
        evidence.select("dealer_id", col("name").alias("block")).dropna().distinct()
    )
    fuzzy_matches = lookup_join(
        name_blocks, similar_names.toDF("host", "block"), ["block"], "inner"
    )
    fuzzy_blocks = fuzzy_matches.selectExpr(
        "dealer_id", "host AS block", "true AS is_guest"
    )
    ids = records.select("dealer_id")
    blocks_by_kind = {
        "id": ids.withColumn("block", _normalise_id("dealer_id")),
        "number": ids.withColumn("block", _extract_id_number("dealer_id")).dropna(),
        "name": union_all([name_blocks, fuzzy_blocks]),
    }
    members = union_with_label("kind", blocks_by_kind).select(
        "dealer_id", xxhash64("kind", "block").alias("block"), "is_guest"
    )
    attributes = records.select(
        "dealer_id", _master_sort_key().alias("record"), "first", "last"
    )
    return lookup_join(members.fillna({"is_guest": False}), attributes, ["dealer_id"])


def _candidates(
    blocks: DataFrame, evidence: DataFrame, max_block_size: int
) -> DataFrame:
    """Generate candidate pairs within each block; `leader_id` is the record with more sales.

    Oversized blocks are subdivided on attributes that different ids of one business also share:
    first a branch, then the time of the id change or all but one character of the id. Records in
    blocks that remain oversized agree on all of these and are compared regardless of block size.
    """
    branches = (
        evidence.select("dealer_id", col("branch").alias("part")).dropna().distinct()
    )
    sub_blocking_rules = [
        lambda members: lookup_join(members, branches, ["dealer_id"]).unionByName(
            members.withColumn("part", _normalise_id("dealer_id"))
        ),
        lambda members: members.withColumn(
            "part", explode(_id_and_period_blocking_keys())
        ),
    ]
    pairs = []
    for subdivide in sub_blocking_rules:
        blocks = materialise(blocks.distinct())
        with_block_size = lookup_join(
            blocks, blocks.groupBy("block").count(), ["block"]
        )
        small_blocks = materialise(
            with_block_size.filter(col("count").between(2, max_block_size))
        )
        pairs.append(_generate_candidate_pairs(small_blocks, small_blocks))
        sub_blocks = subdivide(with_block_size.filter(col("count") > max_block_size))
        blocks = sub_blocks.withColumn("block", xxhash64("block", "part")).select(
            blocks.columns
        )
    pairs.append(
        _generate_candidate_pairs(*_tile_blocks(materialise(blocks.distinct())))
    )
    return (
        union_all(pairs)
        .groupBy("dealer_id", "leader_id")
        .agg(bool_or("is_guest").alias("near_name"))
    )


def _id_and_period_blocking_keys() -> Column:
    """Build blocking keys such that records with similar ids or adjacent periods share a key."""
    normalised_id = _normalise_id("dealer_id")
    deletion_variants = transform(
        sequence(lit(0), length(normalised_id)),
        lambda index: concat(
            F.left(normalised_id, index), substr(normalised_id, index + 2)
        ),
    )
    date_buckets = [
        (floor(unix_date(date_column) / _MAX_PERIOD_GAP_DAYS) + offset).cast("string")
        for date_column in ("first", "last")
        for offset in (0, 1)
    ]
    return array_compact(
        concat(deletion_variants, array(_extract_id_number("dealer_id"), *date_buckets))
    )


def _tile_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a self-join, salted by tile pair to spread each block across tasks."""
    block_sizes = blocks.groupBy("block").count().filter("count > 1")
    num_tiles = ceil(col("count") / _RECORDS_PER_TILE)
    tiled = materialise(lookup_join(blocks, block_sizes, ["block"], "inner")).select(
        "*",
        pmod(xxhash64("dealer_id"), num_tiles).alias("own"),
        explode(sequence(lit(0), num_tiles - 1)).alias("other"),
    )
    left = tiled.withColumn("block", xxhash64("block", "own", "other"))
    right = tiled.withColumn("block", xxhash64("block", "other", "own"))
    # The join has a high fan-out: based on input size alone, Spark would run it in a single task.
    num_partitions = shuffle_partitions(blocks.sparkSession)
    return left.repartition(num_partitions, "block"), right.repartition(
        num_partitions, "block"
    ).hint("merge")


def _generate_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each `left` record with the `right` records in its block not flagged `is_guest`."""
    primary_members = right.filter("NOT is_guest").selectExpr("block", "record AS host")
    return (
        lookup_join(left, primary_members, ["block"], "inner")
        .filter("record <> host")
        .selectExpr(
            "greatest(record, host).dealer_id AS dealer_id",
            "least(record, host).dealer_id AS leader_id",
            "is_guest",
        )
    )


def _compare(pairs: DataFrame, evidence: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each pair's comparison vector, with nulls where a record has no data to compare."""
    attributes = records.selectExpr(
        "dealer_id", "struct(first, last, dealer_name, sale_rows)"
    )
    compared = lookup_join(pairs, attributes.toDF("dealer_id", "own"), ["dealer_id"])
    compared = lookup_join(
        compared,
        attributes.toDF("leader_id", "leader"),
        ["leader_id"],
        key_source=pairs,
    )
    for attribute in ("name", "branch"):
        overlap = _overlap(pairs, evidence, attribute)
        compared = compared.join(overlap, ["dealer_id", "leader_id"], "left")
    # Two rare spellings of one id need not share a branch or a period.
    both_rare = f"id = 'same' AND leader.sale_rows < {_OUTLIER_FACTOR}"
    return compared.withColumn("id", _id_similarity()).selectExpr(
        "dealer_id",
        "leader_id",
        "id",
        """CASE WHEN own.dealer_name IS NULL OR leader.dealer_name IS NULL THEN NULL
                WHEN name_overlap > 0 THEN 'same'
                WHEN near_name THEN 'near'
                ELSE 'other'
           END AS name""",
        f"""CASE WHEN {both_rare} THEN NULL
                 WHEN branch_overlap >= 0.5 THEN 'most'
                 WHEN branch_overlap >= 0.2 THEN 'some'
                 WHEN branch_overlap > 0 THEN 'few'
                 WHEN branch_overlap = 0 THEN 'none'
            END AS branches""",
        f"""CASE WHEN own.first IS NULL OR leader.first IS NULL OR {both_rare} THEN NULL
                 WHEN own.first >= leader.first AND own.last <= leader.last
                     THEN IF(own.sale_rows * {_OUTLIER_FACTOR} <= leader.sale_rows, 'stray', 'within')
                 WHEN abs(datediff(greatest(own.first, leader.first), least(own.last, leader.last)))
                      <= {_MAX_PERIOD_GAP_DAYS} THEN 'adjoining'
                 ELSE 'other'
            END AS period""",
    )


def _id_similarity() -> Column:
    """Classify id similarity; 'near' means one substitution, deletion, insertion or transposition."""
    dealer_id = _normalise_id("dealer_id")
    leader_id = _normalise_id("leader_id")
    edit_distance = levenshtein(dealer_id, leader_id)
    same_characters = sort_array(split(dealer_id, "")) == sort_array(
        split(leader_id, "")
    )
    return (
        when(dealer_id == leader_id, "same")
        .when(
            _extract_id_number("dealer_id") == _extract_id_number("leader_id"),
            "same_number",
        )
        .when((edit_distance == 1) | ((edit_distance == 2) & same_characters), "near")
        .otherwise("other")
    )


def _overlap(pairs: DataFrame, evidence: DataFrame, attribute: str) -> DataFrame:
    """Compute the overlap (0 to 1) of each pair's sales distributions over names or branches.

    Each value contributes the smaller of its two shares, so a one-off sale on either side has
    little effect.
    """
    weights = (
        evidence.dropna(subset=[attribute])
        .groupBy("dealer_id", attribute)
        .agg(expr("greatest(sum(rows), 1) AS weight"))
    )
    totals = weights.groupBy("dealer_id").agg(F.sum("weight").alias("total"))
    with_totals = lookup_join(weights, totals, ["dealer_id"])
    shares = materialise(
        with_totals.selectExpr("dealer_id", attribute, "weight / total AS own")
    )
    pair_shares = lookup_join(
        lookup_join(shares, pairs, ["dealer_id"], "inner"),
        shares.toDF("leader_id", attribute, "leader"),
        ["leader_id", attribute],
    )
    overlap = expr(f"sum(least(own, coalesce(leader, 0))) AS {attribute}_overlap")
    return pair_shares.groupBy("dealer_id", "leader_id").agg(overlap)


def _assign_masters(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each record to its master: the record with the most sales in its connected component."""
    components = find_connected_components(
        records.select("dealer_id"), matches.select("dealer_id", "leader_id")
    )
    clustered = checkpoint(records.join(components, "dealer_id"))
    masters = clustered.groupBy("group_id").agg(
        min_by(struct("dealer_id", "dealer_name"), _master_sort_key()).alias("master")
    )
    max_probabilities = (
        matches.selectExpr(
            "explode(array(dealer_id, leader_id)) AS dealer_id", "match_probability"
        )
        .groupBy("dealer_id")
        .agg(F.max("match_probability").alias("match_probability"))
    )
    return (
        lookup_join(clustered, masters, ["group_id"])
        .join(max_probabilities, "dealer_id", "left")
        .selectExpr(
            "dealer_id",
            "dealer_name",
            "sale_rows",
            "master.dealer_id AS master_id",
            "master.dealer_name AS master_name",
            "group_size AS master_records",
            "match_probability",
        )
    )
