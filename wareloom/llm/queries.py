"""Queries that run the operators on full corpus tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.llm.corpus import is_held_out, load_corpus_table, get_vocabulary_path
from wareloom.llm.hamming_search import find_nearest_neighbors, binary_quantize
from wareloom.llm.language_id import LanguageModel, fit_languages, identify_languages
from wareloom.llm.minhash import SimilarityConfig
from wareloom.llm.mixing import mix_sources, compute_temperature_weights
from wareloom.llm.near_duplicates import find_near_duplicate_groups
from wareloom.llm.part_files import get_data_folder
from wareloom.llm.piece_models import PieceModel
from wareloom.llm.pieces import encode_pieces
from wareloom.llm.sharding import assign_shards
from wareloom.llm.token_files import read_token_documents, write_token_files
from wareloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wareloom.llm.warc_reader import read_warc
from wareloom.llm.warc_writer import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    write_warc,
)
from wareloom.workspace import new_shared_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
NEAR_DUPLICATE_CONFIG = SimilarityConfig(threshold=0.85, shingle_words=3)
NUM_SHARDS = 16
NUM_NEIGHBORS = 10
QUERY_SAMPLE_INTERVAL = 50


def fit_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = load_corpus_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return fit_toxicity(load_corpus_table(spark, corpus_dir, "documents"), labels)


def fit_language_model(spark: SparkSession, corpus_dir: str) -> LanguageModel:
    """Train a language identification model on the documents, excluding the held-out set."""
    return fit_languages(
        load_corpus_table(spark, corpus_dir, "documents").filter(~is_held_out())
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents that share at least 85% of their three-word shingles."""
    return find_near_duplicate_groups(
        load_corpus_table(spark, sf_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out for evaluation."""
    scored_df = score_toxicity(
        load_corpus_table(spark, sf_dir, "documents"), fit_toxicity_model(spark, sf_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document and flag those held out for evaluation."""
    predictions = identify_languages(
        load_corpus_table(spark, sf_dir, "documents"), fit_language_model(spark, sf_dir)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document into SentencePiece ids and check whether they decode to the original text."""
    model = PieceModel.load(spark, get_vocabulary_path(PIECE_VOCABULARY))
    encoded_df = encode_pieces(load_corpus_table(spark, sf_dir, "documents"), model)
    return encoded_df.select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "round_trip"
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document training order, weighting each source by the square root of its size."""
    documents = load_corpus_table(spark, sf_dir, "documents").select("doc_id", "source")
    return mix_sources(documents, compute_temperature_weights(documents))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle into 16 shards balanced by row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    documents = load_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    # Balancing by row count requires a full reassignment when a shard is added, so grown_shard is always null.
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(documents, NUM_SHARDS).select(
        *documents.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        grown_shard,
        "row_no"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbors of every 50th one, by Hamming distance on sign bits."""
    embeddings = load_corpus_table(spark, sf_dir, "embeddings")
    codes = embeddings.select(
        "vec_id", binary_quantize(F.col("embedding")).alias("code")
    )
    return find_nearest_neighbors(
        codes, codes.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBORS
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read back each record's metadata."""
    output_dir = new_shared_path(spark, "archives")
    write_warc(load_corpus_table(spark, sf_dir, "pages"), output_dir)
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("bigint")
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, get_data_folder(output_dir)).select(
        headers[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        headers[REFERS_TO_PAGE_ID_HEADER.lower()].cast("bigint").alias("refers_to"),
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to token files and return each document's offset, token count and token id checksum."""
    output_dir = new_shared_path(spark, "tokens")
    write_token_files(
        load_corpus_table(spark, sf_dir, "documents"),
        output_dir,
        get_vocabulary_path(BYTE_VOCABULARY),
        EOS_TOKEN_ID,
    )
    return read_token_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
