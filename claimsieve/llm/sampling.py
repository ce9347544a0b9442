"""Fit models on size-limited samples of labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from claimsieve.llm.batches import Columns, select_texts_with_id, map_partitions
from claimsieve.operators.relational import lookup
from claimsieve.sources.staging import materialize, temporary_staging

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleLimit:
    """The maximum document count and total text bytes of a training sample."""

    documents: int
    text_bytes: int


def held_out() -> Column:
    """Return a boolean column that is true if `doc_id` is in the 25% evaluation split."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_on_sample(
    fit: Callable[[pa.Table], Model],
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit,
) -> Model:
    """Fit a model on the output of `sample_balanced_by_label`. `fit` runs in a task, so no text leaves the executors."""

    def fit_partition(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if batches := list(batch_iter):
            yield {"model": [pickle.dumps(fit(pa.Table.from_batches(batches)))]}

    with temporary_staging(documents.sparkSession):
        model_rows = map_partitions(
            sample_balanced_by_label(documents, labels, sample_limit),
            fit_partition,
            "model binary",
        ).collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(pa.table({"text": [], "label": []}))
    )


def sample_balanced_by_label(
    documents: DataFrame, labels: DataFrame, sample_limit: SampleLimit
) -> DataFrame:
    """Return a single-partition sample of untruncated `text` and `label`, with roughly equal bytes per label.

    `labels` has `doc_id` and `label`. Null labels and empty texts are skipped. Texts are deduplicated,
    keeping the maximum label. The sample and its order are deterministic and depend only on the content.
    """
    texts = select_texts_with_id(documents).withColumn("draw", F.xxhash64("text"))
    candidates = materialize(
        texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .join(
            labels.where("label IS NOT NULL").select("doc_id", "label").distinct(),
            "doc_id",
        )
        .groupBy("draw", "size")
        .agg(F.max("label").alias("label"))
        .where("size > 0"),
        "sample-pool",
    )
    # `depth` estimates the cumulative bytes of texts with the same label and a smaller hash (`draw`).
    ranked = (
        lookup(
            candidates,
            candidates.groupBy("label").agg(F.sum("size").alias("supply")),
            "label",
        )
        .withColumn("depth", F.expr("supply * (draw / pow(2, 64) + 0.5)"))
        .where(F.col("depth") <= 2 * sample_limit.text_bytes)
        .orderBy("depth", "draw")
        .limit(sample_limit.documents)
    )
    selected_rows = []
    remaining_bytes = sample_limit.text_bytes
    for row in ranked.collect():
        if row.size <= remaining_bytes:
            selected_rows.append(row.asDict())
            remaining_bytes -= row.size
    selected_df = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_rows, to_arrow_schema(ranked.schema))
    )
    sample = (
        texts.join(F.broadcast(selected_df), "draw")
        .select("depth", "text", "label")
        .distinct()
    )
    return sample.repartition(1).sortWithinPartitions("depth", "text").drop("depth")
