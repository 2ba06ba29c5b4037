"""A bucketed copy of the crawl that supports page lookups without a full scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from tercet.operators.joins import filter_by_keys
from tercet.sources import schemas
from tercet.sources.folders import Folder
from tercet.sources.readers import read_pages

BUCKET_BYTES = 64 << 20
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16
# Parquet skips data one column page at a time, so small pages reduce the data read per lookup.
PARQUET_PAGE_BYTES = 1 << 16
SIZE_FILE = "_CRAWL_BYTES"


class PageStore:
    """The pages at ``crawl_path``, copied to ``path``, bucketed by ID and sorted within buckets.

    The copy is rebuilt when it is missing or the size of the crawl has changed.
    """

    def __init__(self, spark: SparkSession, crawl_path: str, path: str):
        crawl_bytes = Folder(spark, crawl_path).size()
        store_dir = Folder(spark, path)
        num_buckets = min(max(MIN_BUCKETS, crawl_bytes // BUCKET_BYTES), MAX_BUCKETS)
        self._bucket = (
            pmod(xxhash64("webpage_id"), num_buckets).cast("int").alias("bucket")
        )
        if store_dir.read_text(SIZE_FILE) != str(crawl_bytes):
            pages_df = (
                read_pages(spark, crawl_path)
                .select("*", self._bucket)
                .repartition("bucket")
            )
            writer = pages_df.sortWithinPartitions("bucket", "webpage_id").write
            writer = writer.option("parquet.page.size", PARQUET_PAGE_BYTES)
            writer.option("partitionOverwriteMode", "static").parquet(
                path, "overwrite", "bucket"
            )
            store_dir.write_text(SIZE_FILE, str(crawl_bytes))
        self._pages = spark.read.schema(f"{schemas.WEB_PAGES}, bucket int").parquet(
            path
        )

    def fetch(self, ids_df: DataFrame) -> DataFrame:
        """Return the pages whose ``webpage_id`` is in ``ids_df``, scanning only their buckets."""
        bucket_ids = [
            bucket for (bucket,) in ids_df.select(self._bucket).distinct().collect()
        ]
        pages_df = self._pages.filter(col("bucket").isin(bucket_ids)).drop("bucket")
        return filter_by_keys(pages_df, ids_df, "webpage_id")
