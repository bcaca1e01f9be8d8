"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the reference tables ``labels``
and ``benchmark``. All stages except the last preserve the columns of ``docs``. Each operator's docstring
describes how it handles nulls, empty texts and duplicate rows. Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from barcast.llm.decontamination import ContaminationDetector
from barcast.llm.frames import store, text_bytes, unique_column_name
from barcast.llm.passage_dedup import remove_repeated_passages
from barcast.llm.queries import load_byte_encoding, read_input, fit_toxicity_model
from barcast.llm.simhash import drop_near_duplicates
from barcast.llm.toxicity import drop_toxic
from barcast.runtime import build_session

DECONTAMINATION = ContaminationDetector(shingle_words=5, min_containment=0.8)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled corpus.

    Classification depends only on the text, so duplicate rows get the same result. Null and empty texts
    have no features and are kept unless most labels are toxic. Without labels, all rows are kept.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster of near-duplicates.

    Texts without words, including nulls, form one cluster. Duplicate rows are kept once, and a cluster
    whose doc_ids are all null keeps one row.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and recompute n_chars.

    Documents with no text remaining are dropped. Null and empty input texts are kept, and rows with the
    same doc_id are not deduplicated against each other. A document is also dropped if it matched a
    benchmark item before deduplication but matches none after: removing a shared passage, such as an
    instruction line, would hide the rest of the item from the decontamination stage.
    """
    benchmark_df = read_input(spark, sf_dir, "benchmark")
    pre_matches, post_matches, saved_text = (
        unique_column_name(docs, name) for name in ("held", "shown", "kept")
    )
    deduped_df = store(
        remove_repeated_passages(
            DECONTAMINATION.with_matches(docs, benchmark_df, pre_matches), min_bytes=50
        ),
        "cut",
    )
    # Recheck only the texts that matched a benchmark item before deduplication.
    masked_df = deduped_df.withColumns(
        {saved_text: col("text"), "text": when(size(pre_matches) > 0, col("text"))}
    )
    rechecked_df = DECONTAMINATION.with_matches(
        masked_df, benchmark_df, post_matches
    ).withColumn("text", col(saved_text))
    result_df = rechecked_df.filter(
        (size(pre_matches) == 0) | (size(post_matches) > 0)
    ).drop(pre_matches, post_matches, saved_text)
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Matching depends only on each row's text. Texts without words, including nulls, are kept.
    """
    return DECONTAMINATION.drop(docs, read_input(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and ``round_trip`` (whether the IDs decode to the text) per row.

    A null or empty text has no tokens.
    """
    return docs.select(
        "doc_id", "text", load_byte_encoding().round_trip().alias("coded")
    ).select(
        "doc_id",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("bigint").alias("n_tokens"),
        (col("coded.decoded") == text_bytes("text")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage for the next stage to read."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder of documents, labels and benchmark as Parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
