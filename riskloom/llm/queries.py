"""One query per operator, each run on a full table in ``source_dir`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.dedup.lines import remove_repeated_lines
from riskloom.llm.dedup.minhash import MinHash
from riskloom.llm.dedup.near_copies import find_near_duplicate_groups
from riskloom.llm.dedup.substrings import cut_repeated_substrings
from riskloom.llm.filters.language import fit_language_model
from riskloom.llm.filters.quality import fit_quality_model
from riskloom.llm.filters.secret_scan import find_secrets, fit_secret_filter
from riskloom.llm.search.hash_forest import nearest_by_cosine
from riskloom.llm.search.kd_trees import top_by_inner_product
from riskloom.llm.search.tiles import is_finite
from riskloom.llm.tokens.byte_bpe import ByteBpe
from riskloom.llm.tokens.packing import split_into_pieces, assign_pieces_to_sequences
from riskloom.llm.tokens.tokenizer_json import JsonTokenizer
from riskloom.llm.tokens.vocabulary_files import read_ranks, resolve_tokenizer_path
from riskloom.llm.tokens.word_cache import ID_TYPE

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Return each text and its removed line count."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, report="report").select(
        "doc_id", "text", "report.*"
    )


def near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets are at least 80% similar, and keep the first of each group."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir, "documents"), MinHash(shingle_words=4)
    ).drop("version")


def bpe_round_trip(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text. Return the token count and SHA-256 digests of the ids and the decoded bytes."""
    codec = ByteBpe(
        spark, read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    )
    encoded = read_table(spark, source_dir, "documents").select(
        "doc_id", codec.encode(F.col("text")).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.expr(f"length(ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def sequence_packing(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences. Return each piece's position and a checksum of its ids."""
    ids = JsonTokenizer(
        spark, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    ).encode(F.col("text"))
    docs = read_table(spark, source_dir, "documents")
    pieces = split_into_pieces(
        docs, ids, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeats of 100-byte substrings. Return per-document removal counts and a digest of the remaining text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut_repeated_substrings(docs, window=100, result="cut").select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("cut.kept")).alias("n_removed"),
        F.size("cut.spans").cast("long").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every text, with the labels of a third of the documents held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _id_hash_bucket(3) == 1
    labels = (
        read_table(spark, source_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    score = fit_quality_model(docs, labels).score(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_by_cosine(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every text, with a quarter of the documents held out from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _id_hash_bucket(4) == 2
    prediction = fit_language_model(docs.filter(~held_out)).predict(F.col("text"))
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the offsets and confidence score of each detected credential, with a digest in place of its value."""
    docs = read_table(spark, source_dir, "documents")
    secrets = find_secrets(docs, fit_secret_filter(docs), F.col("source"))
    return secrets.select(
        "doc_id", "start", "end", "score", F.sha2("value", 256).alias("value_sha256")
    )


def exact_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantise vectors to steps of 1/1024, then find the top ten inner products for each id divisible by 100."""
    quantised = F.transform(
        "embedding", lambda component: F.floor(1024 * component.cast("double"))
    )
    vectors = read_table(spark, source_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    vectors = vectors.select("vec_id", quantised.alias("embedding"))
    return top_by_inner_product(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def _id_hash_bucket(n_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets
