"""From raw documents to packed training sequences.

Toxic documents go first, then the lines that a source repeats on many documents, near-duplicates
but one of each group, documents that hold benchmark passages, and last the remaining texts are
tokenised and packed into sequences. Each stage is written to the shared working folder and read
again by the next one, so a lost executor never costs more than the stage at hand.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from tidemart.llm.frames import read_table, stored


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.drop_boilerplate_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.vocabulary_path())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the packed pieces.

    The folder also holds ``labels`` for the toxicity stage and ``benchmark`` for decontamination.
    Documents keep all their columns up to the last stage, which returns
    ``doc_id, piece, start, length, ids, sequence_id, offset``. Each operator states what it does
    with null, empty and repeated rows; an empty table passes through as one.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
