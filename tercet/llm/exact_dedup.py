"""Sort-based exact deduplication using only built-in DataFrame functions.

Rows are range-partitioned on their normalised bytes using sampled boundaries. Spark's external
sort makes duplicates adjacent, and each row's full content is compared with the previous row's.
Range keys are truncated to `PREFIX_BYTES` to bound the sample size. A checksum distributes texts
with the same prefix but is never used to test equality. To handle skew, hot keys are salted first,
and the first row of each salt bucket is sorted again in a second pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tercet.execution import get_shuffle_parallelism
from tercet.sources.scratch import materialize

PREFIX_BYTES = 128
MAX_SALT_BUCKETS = 4096
SALT_BUCKETS_PER_TASK = 4
SAMPLES_PER_SALT_BUCKET = 16

# Matches runs of ASCII whitespace, except a single space, which is already normalised.
IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

_RANGE_KEY = ("head", "checksum")


def normalise_text(text: Column) -> Column:
    """Collapse ASCII whitespace runs to one space and return UTF-8 bytes; null becomes empty."""
    return regexp_replace(coalesce(text, lit("")), IRREGULAR_WHITESPACE, " ").cast(
        "binary"
    )


def _hot_key_salt(docs: DataFrame) -> Column | None:
    """Return a salt column that is null except for hot keys, or None if there are no hot keys.

    A content value is hot if it would fill at least two salt buckets. Hot keys are detected from a
    bounded sample, which does not affect the deduplication result.
    """
    num_buckets = min(
        SALT_BUCKETS_PER_TASK * get_shuffle_parallelism(docs.sparkSession),
        MAX_SALT_BUCKETS,
    )
    fraction = min(1.0, num_buckets * SAMPLES_PER_SALT_BUCKET / max(docs.count(), 1))
    sampled = docs.select("text").sample(fraction, seed=1)
    counts = sampled.groupBy(
        xxhash64(normalise_text(col("text"))).alias("checksum")
    ).count()
    hot_keys = counts.filter(col("count") >= 2 * SAMPLES_PER_SALT_BUCKET).collect()
    if not hot_keys:
        return None
    is_hot_key = xxhash64("content").isin([row.checksum for row in hot_keys])
    return when(is_hot_key, pmod(xxhash64("doc_id", spark_partition_id()), num_buckets))


def _mark_duplicate_groups(rows: DataFrame) -> DataFrame:
    """Sort by content and annotate each row with its duplicate group.

    ``kept`` flags the group's first row, ``keep_id`` is that row's id, and ``group_size`` is summed
    over the group.
    """
    prefix = substring("content", 1, PREFIX_BYTES)
    checksum = xxhash64("content", "stripe")
    partitioned = rows.withColumns(
        {"head": prefix, "checksum": checksum}
    ).repartitionByRange(*_RANGE_KEY)
    sort_window = Window.partitionBy(*_RANGE_KEY).orderBy(
        "content", asc_nulls_last("doc_id")
    )
    is_group_start = ~col("content").eqNullSafe(lag("content").over(sort_window))
    group_number = count_if("kept").over(
        sort_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = partitioned.withColumn("kept", is_group_start).withColumn(
        "run", group_number
    )
    group_window = Window.partitionBy(*_RANGE_KEY, "run")
    aggregates = {
        "keep_id": F.min("doc_id").over(group_window),
        "group_size": F.sum("group_size").over(group_window),
    }
    return numbered.withColumns(aggregates).drop(*_RANGE_KEY, "run")


def _prepare_dedup_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        "doc_id",
        normalise_text(col("text")).alias("content"),
        lit(None).cast("bigint").alias("stripe"),
        lit(1).cast("bigint").alias("group_size"),
        *extra_columns,
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared in full after `normalise_text`, so null equals empty. Each duplicate group
    keeps exactly one row, the one with the smallest id, even if that row is repeated. Null ids
    sort last. Other columns are ignored, and empty input gives an empty result.
    """
    output_columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    rows = _prepare_dedup_rows(docs).withColumn("text_sha256", sha2("content", 256))
    salt = _hot_key_salt(docs)
    if salt is None:
        return _mark_duplicate_groups(rows).select(*output_columns)

    is_first_in_bucket = col("kept") & col("stripe").isNotNull()
    salted = _mark_duplicate_groups(rows.withColumn("stripe", salt))
    salted = salted.withColumn("content", when(is_first_in_bucket, col("content")))
    salted = materialize(salted, "sorted-runs")
    representatives = salted.filter(is_first_in_bucket).withColumnRenamed(
        "stripe", "led"
    )
    merged = _mark_duplicate_groups(
        representatives.withColumn("stripe", lit(0))
    ).select(
        "text_sha256",
        col("led").alias("stripe"),
        struct("keep_id", "group_size", "kept").alias("overall"),
    )
    return salted.join(merged, ["text_sha256", "stripe"], "left").select(
        "doc_id",
        coalesce("overall.keep_id", "keep_id").alias("keep_id"),
        coalesce("overall.group_size", "group_size").alias("group_size"),
        (col("kept") & coalesce("overall.kept", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all columns unchanged.

    Full rows are carried through the sort to avoid joining back to the input.
    """
    rows = _prepare_dedup_rows(docs, struct("*").alias("row"))
    salt = _hot_key_salt(docs)
    if salt is not None:
        hot_rows = rows.filter(salt.isNotNull()).withColumn("stripe", salt)
        representatives = (
            _mark_duplicate_groups(hot_rows)
            .filter("kept")
            .withColumn("stripe", lit(None))
        )
        rows = rows.filter(salt.isNull()).unionByName(
            representatives.select(*rows.columns)
        )
    return _mark_duplicate_groups(rows).filter("kept").select("row.*")
