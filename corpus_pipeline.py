"""Convert raw documents to token ids: filter by toxicity and language, deduplicate, mix sources and tokenize.

Each stage takes the previous stage's output and the corpus directory, which holds the labelled training data.

    python corpus_pipeline.py --source corpus --output tokens
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.llm.corpus import (
    limit_arrow_batches,
    load_corpus_table,
    get_vocabulary_path,
)
from wareloom.llm.language_id import identify_languages
from wareloom.llm.mixing import mix_sources, compute_temperature_weights
from wareloom.llm.near_duplicates import drop_near_duplicates
from wareloom.llm.piece_models import PieceModel
from wareloom.llm.pieces import encode_pieces
from wareloom.llm.queries import (
    PIECE_VOCABULARY,
    fit_language_model,
    fit_toxicity_model,
)
from wareloom.llm.rows import pack_rows, unpack_rows
from wareloom.llm.toxicity import score_toxicity
from wareloom.session import build_session
from wareloom.workspace import materialize, new_shared_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    scored_df = score_toxicity(
        pack_rows(docs, text=F.col("text")), fit_toxicity_model(spark, sf_dir)
    )
    return unpack_rows(scored_df.filter(F.col("predicted") == 0))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low-confidence language prediction, including all whose text is null or has no letters."""
    identified_df = identify_languages(
        pack_rows(docs, text=F.col("text")), fit_language_model(spark, sf_dir)
    )
    return unpack_rows(identified_df.filter(~F.col("rejected")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group (80% similarity on five-word shingles)."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same row count, weighting each source by the square root of its size.

    Large sources are downsampled and small ones upsampled; null is treated as its own source. Rows are sorted by
    mixture position, so each output file matches the target weights on its own.
    """
    packed_df = pack_rows(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unpack_rows(
        mix_sources(packed_df, compute_temperature_weights(packed_df)).orderBy(
            "position"
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids``, the token count and a round-trip decoding flag."""
    limit_arrow_batches(spark)
    encoded_df = encode_pieces(
        docs, PieceModel.load(spark, get_vocabulary_path(PIECE_VOCABULARY))
    )
    return encoded_df.withColumn("n_tokens", F.size("ids")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", deduplicate),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, write to a new shared path and return the result."""
    return run_pipeline(spark, sf_dir, new_shared_path(spark, "corpus"))


def run_pipeline(spark: SparkSession, source_dir: str, output_path: str) -> DataFrame:
    """Run all stages and write the result to a new Parquet table. Intermediate tables are deleted afterwards."""
    docs = load_corpus_table(spark, source_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope(spark):
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, source_dir))
        final_stage(spark, docs, source_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--source",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="the new Parquet table")
    args = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), args.source, args.output).show()


if __name__ == "__main__":
    main()
