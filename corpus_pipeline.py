"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve the document schema.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.llm.decontamination import drop_contaminated
from tillvoice.llm.jaccard_join import drop_near_duplicates
from tillvoice.llm.packing import (
    assemble_sequences,
    pack_pieces,
    build_packing_manifest,
    tokenize_and_chunk,
)
from tillvoice.llm.queries import END_OF_DOCUMENT, TRAINING_VOCABULARY
from tillvoice.llm.secret_examples import generate_synthetic_findings
from tillvoice.llm.secret_scan import redact_secrets, train_secret_model
from tillvoice.llm.selection import get_training_labels
from tillvoice.llm.tables import read_benchmark, read_documents, read_labels
from tillvoice.llm.toxicity import drop_toxic, train_toxicity_model
from tillvoice.llm.vocabularies import load_vocabulary
from tillvoice.scratch import materialize
from tillvoice.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier."""
    labels = get_training_labels(read_labels(spark, sf_dir), "toxic")
    return drop_toxic(docs, train_toxicity_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``, keeping every document."""
    redacted = redact_secrets(
        "text", train_secret_model(generate_synthetic_findings(docs))
    )
    column_updates = {"text": redacted}
    if "n_chars" in docs.columns:
        is_changed = redacted != F.col("text")
        column_updates["n_chars"] = F.when(is_changed, F.length(redacted)).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(column_updates)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that assigns each document chunk to a training sequence."""
    return build_packing_manifest(
        docs, load_vocabulary(TRAINING_VOCABULARY), END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write each cleaning stage's output and the token ids (``sequences``) to ``output_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    chunks_df = tokenize_and_chunk(
        docs, load_vocabulary(TRAINING_VOCABULARY), END_OF_DOCUMENT
    )
    assemble_sequences(pack_pieces(chunks_df)).write.parquet(f"{output_dir}/sequences")


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the results")
    options = parser.parse_args()
    export(build_session("corpus pipeline"), options.data_dir, options.output)
