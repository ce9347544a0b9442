"""Build token files from raw documents: filter toxicity, deduplicate, decontaminate, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA TOKEN_FOLDER

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its output is
materialized as Parquet in the shared checkpoint directory and read back as the next stage's `docs`.

All stages process texts without truncation and return an empty result for empty input. All but the
last pass their input columns through unchanged, regardless of column names or null values.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import (
    decontamination,
    mixing,
    near_duplicates,
    token_files,
    toxicity,
)
from claimsieve.llm.queries import END_OF_DOCUMENT_ID, read_table
from claimsieve.llm.sampling import held_out
from claimsieve.session import build_session
from claimsieve.sources.staging import materialize_result, make_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the non-held-out labels and keep documents that score below 0.3.

    Null and empty texts are kept. Only the text is scored, so duplicate rows and rows with a null id are kept too.
    """
    classifier = toxicity.train_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~held_out())
    )
    return toxicity.drop_toxic(docs, classifier, threshold=0.3)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts never match and are kept. Duplicate rows are deduplicated. Rows with a null id are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that share no word 10-gram with the benchmark.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Rows with a null id are dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources using square-root size weights, and interleave all sources evenly.

    In every prefix of the output, each source deviates from its share by less than one document. A null
    source is treated as a separate source, and a null or empty text counts as one character. Duplicate rows
    are scheduled independently. Deadline ties are broken by source name.
    """
    return mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files in the row order of `docs` (the mixture order) and return a listing of their contents.

    A null or empty text encodes to just the end-of-document id. Duplicate rows are all written; null ids are skipped.
    """
    folder = folder or make_scratch_path(spark, "tokens")
    docs, order = token_files.preserve_row_order(docs)
    token_files.write_token_files(docs, folder, END_OF_DOCUMENT_ID, order=order)
    return token_files.read_token_files(spark, folder, with_ids=False).drop("file")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table. `folder` is a new output directory and defaults to a scratch path."""
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in transform_stages:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir, folder)


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("folder", help="new folder for the token files")
    args = parser.parse_args()
    output_df = run(build_session(), args.data, args.folder)
    output_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
