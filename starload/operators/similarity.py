"""Exact similarity self-join for strings within an edit distance of two.

The shorter string of a pair is split into equal parts. Two edits affect at most two parts, called
gaps (`hole_1` and `hole_2`). Everything outside the gaps also appears in the other string: the
prefix and suffix match, and the middle is shifted by at most one position. Hashing the text outside
each choice of gaps therefore gives every matching pair a common bucket.

Strings with a lot of boilerplate can form oversized buckets without being similar. These buckets
are refined before joining: their gaps are split into smaller parts so that the hash covers more
of each string, down to single characters if needed. Non-adjacent gaps are only needed for pairs
that differ in both, so a gap containing only boilerplate is pruned immediately. No step drops a
matching pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, levenshtein, sequence

from starload.operators.frames import repartition_evenly, union_all
from starload.operators.joins import is_broadcastable, lookup_join
from starload.operators.prefilter import prefilter_by_keys, split_by_keys
from starload.scratch import checkpoint, materialise

MAX_DISTANCE = 2
_PARTS_PER_GAP = 4


def find_similar_pairs(texts: DataFrame, max_anchors: int = 64) -> DataFrame:
    """Return all pairs `text_a < text_b` with an edit `distance` of 1 or 2.

    `texts` must have a single column of distinct, non-empty strings. Buckets that would compare a
    string with more than `max_anchors` others are refined before joining. This threshold affects
    only performance.
    """
    # Emit one row per `span`, the possible length of the shorter string in a matching pair.
    pending = texts.toDF("text").selectExpr(
        "text",
        f"explode(sequence(greatest(length(text) - {MAX_DISTANCE}, 1), length(text))) AS span",
        "0L AS hole_1",
        "0L AS hole_2",
    )
    parts, candidates = 1, []
    while not candidates or not pending.isEmpty():
        parts *= _PARTS_PER_GAP
        bucketed = materialise(
            _filter_candidate_buckets(_with_buckets(_split_gaps(pending), parts))
        )
        needs_refinement = expr(f"anchors > {max_anchors} AND span > {parts}")
        candidates.append(_candidates(bucketed.filter(~needs_refinement)))
        pending = bucketed.filter(needs_refinement).select(pending.columns).distinct()
    # levenshtein returns -1 when the distance exceeds the threshold.
    distance = levenshtein("text_a", "text_b", MAX_DISTANCE)
    return (
        union_all(candidates)
        .filter(distance > 0)
        .distinct()
        .withColumn("distance", distance)
    )


def _split_gaps(pending: DataFrame) -> DataFrame:
    """Split both gaps into smaller parts and emit one row per combination of parts."""
    # Checkpoint so that evaluating the parts several times does not repeat the shuffle.
    exploded = checkpoint(repartition_evenly(pending))
    for gap_col in ("hole_1", "hole_2"):
        first_part = col(gap_col) * _PARTS_PER_GAP
        exploded = exploded.withColumn(
            gap_col, explode(sequence(first_part, first_part + _PARTS_PER_GAP - 1))
        )
    return exploded.filter("hole_1 <= hole_2")


def _with_buckets(gaps: DataFrame, parts: int) -> DataFrame:
    """Hash the text outside the gaps into a `bucket`, once per possible `shift` of the middle.

    `is_anchor` flags a string acting as the shorter side of a pair: at its own length, unshifted.
    For non-adjacent gaps, `filling_1` and `filling_2` hold hashes of the gap contents.
    """
    bounds = [
        f"CAST((hole_{gap} + {offset}) * span DIV {parts} AS INT) AS {edge}_{gap}"
        for gap in (1, 2)
        for offset, edge in enumerate(("start", "end"))
    ]
    return (
        gaps.selectExpr("*", *bounds, "length(text) - span AS extra")
        .filter("start_1 < end_1 AND start_2 < end_2")
        .selectExpr("*", "greatest(start_2 - end_1, 0) AS middle")
        .selectExpr(
            "*", "explode(IF(middle > 0, sequence(extra - 1, 1), array(0))) AS shift"
        )
        .selectExpr(
            *gaps.columns,
            "extra = 0 AND shift = 0 AS is_anchor",
            """xxhash64(span, hole_1, hole_2, left(text, start_1),
                        substr(text, end_1 + shift + 1, middle), right(text, span - end_2)
               ) AS bucket""",
            """IF(middle > 0, xxhash64(substr(text, start_1 + 1, end_1 - start_1 + shift)), NULL
               ) AS filling_1""",
            """IF(middle > 0,
                  xxhash64(substr(text, start_2 + shift + 1, end_2 - start_2 + extra - shift)), NULL
               ) AS filling_2""",
        )
    )


def _filter_candidate_buckets(hashed: DataFrame) -> DataFrame:
    """Keep rows in buckets that can produce a pair, and add each bucket's `anchors` count.

    Most buckets contain a single row; for those rows, only the bucket key is shuffled.
    """
    has_pair = expr("count(*) > 1 AND bool_or(is_anchor) AS has_pair")
    paired_buckets = materialise(
        hashed.groupBy("bucket").agg(has_pair).filter("has_pair")
    )
    hashed, _ = split_by_keys(hashed, paired_buckets, ["bucket"])
    has_constant_gap = (
        "min(filling_1) = max(filling_1) OR min(filling_2) = max(filling_2)"
    )
    anchor_counts = materialise(
        hashed.groupBy("bucket")
        .agg(
            count_if("is_anchor").alias("anchors"),
            expr(f"count(*) > 1 AND ({has_constant_gap}) IS NOT TRUE AS has_variety"),
        )
        .filter("anchors > 0 AND has_variety")
        .drop("has_variety")
    )
    return lookup_join(
        prefilter_by_keys(hashed, anchor_counts, ["bucket"]),
        anchor_counts,
        ["bucket"],
        "inner",
    )


def _candidates(hashed: DataFrame) -> DataFrame:
    """Pair each string with the anchors in its bucket that differ from it in every gap."""
    anchors = hashed.filter("is_anchor").selectExpr(
        "bucket", "struct(text, filling_1, filling_2) AS anchor"
    )
    # Repartition before a broadcast join, or all comparisons would run in the few scan tasks.
    probes = repartition_evenly(hashed) if is_broadcastable(anchors) else hashed
    return (
        lookup_join(probes, anchors, ["bucket"], "inner")
        .filter("text <> anchor.text")
        .filter(
            "(filling_1 = anchor.filling_1 OR filling_2 = anchor.filling_2) IS NOT TRUE"
        )
        .selectExpr(
            "least(text, anchor.text) AS text_a",
            "greatest(text, anchor.text) AS text_b",
        )
    )
