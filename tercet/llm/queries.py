"""Named queries with production settings over a directory of the tables in `TABLE_SCHEMAS`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from tercet.execution import spread
from tercet.llm.bpe import BytePairTokenizer
from tercet.llm.chat_windows import format_conversations
from tercet.llm.embedding_dedup import embedding_duplicates
from tercet.llm.exact_dedup import exact_duplicates
from tercet.llm.near_dedup import near_duplicates
from tercet.llm.packing import pack, split_documents
from tercet.llm.quality import QualityModel
from tercet.llm.secret_scan import HEURISTIC_SECRET_TYPES, scan_secrets
from tercet.llm.token_files import read_token_files, write_token_files
from tercet.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tercet.llm.toxicity import ToxicityModel
from tercet.sources.readers import table_path
from tercet.sources.scratch import scratch_folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM, GOOD_FROM = 0.3, 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    return spread(docs.select("doc_id", "text"), "doc_id")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_held_out(label_col: str) -> Column:
    return _in_fold(2, 4) if label_col == "toxic" else _in_fold(1, 3)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return the ``quality`` or ``toxic`` labels, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label_col)).select(
        "doc_id", col(label_col).alias("label")
    )


def _select_predictions(
    scored: DataFrame, label_col: str, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(label_col).alias("held_out"), "score", predicted
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the ids are held out from training."""
    docs = _read_texts(spark, data_dir)
    model = ToxicityModel.fit(docs, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(docs), "toxic", TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. A third of the ids are held out from training."""
    docs = _read_texts(spark, data_dir)
    model = QualityModel.fit(docs, training_labels(spark, data_dir, "quality"))
    return _select_predictions(model.score(docs), "quality", GOOD_FROM)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    return tokenizer.decode(tokenizer.encode(_read_texts(spark, data_dir))).select(
        "doc_id",
        (octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicates(_read_texts(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and cluster at a cosine similarity of at least 0.9."""
    return embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER))
    stored = read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that match after whitespace normalisation and flag the one to keep."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of heuristic findings, plus all findings as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in HEURISTIC_SECRET_TYPES
        ),
        sha2(format_spans(filter_by_kind(*HEURISTIC_SECRET_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = split_documents(
        _read_texts(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return pack(chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"))


def chat_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as 2,048-token windows, with the spans included in the loss."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns, resolve_tokenizer_path(BYTE_TOKENIZER))
