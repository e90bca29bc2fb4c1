"""Five-stage pipeline that turns raw documents into a packing manifest for training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input schema, including extra columns. The first stage drops null, empty and short texts. A null language
or source is treated as missing evidence, duplicate rows are deduplicated, and empty input yields an empty manifest.
"""

from pyspark.sql import DataFrame, SparkSession

from tripledger.llm.decontamination import drop_contaminated
from tripledger.llm.language import EvidenceColumns, filter_by_language
from tripledger.llm.letter_model import UNKNOWN_LANGUAGE, train_letter_model
from tripledger.llm.near_duplicates import drop_near_duplicates
from tripledger.llm.quality import filter_by_quality
from tripledger.llm.queries import build_packing_manifest, read_table
from tripledger.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents."""
    return filter_by_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus's labelled languages.

    If no document has a label, there are no languages to classify against and the input is returned unchanged.
    """
    model = train_letter_model(docs)
    if model.languages == [UNKNOWN_LANGUAGE]:
        return docs
    return filter_by_language(
        docs, model, EvidenceColumns(declared="lang", address="source")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
