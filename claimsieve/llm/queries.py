"""Queries that run the corpus operators on a directory of tables, each taking `(spark, data_dir)`.

Where an operator returns full texts or long lists, the query reports a digest of them instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import (
    alignment,
    chat,
    decontamination,
    impact_index,
    language,
    mixing,
    near_duplicates,
    neighbours,
    ranked_search,
    repeats,
    token_files,
    toxicity,
    warc_records,
)
from claimsieve.llm.personal_data import patterns, redaction
from claimsieve.llm.sampling import held_out
from claimsieve.llm.tokenizer_pair import TokenizerPair
from claimsieve.llm.warc_archive import Archive
from claimsieve.sources.staging import make_scratch_path

END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked directly or transitively by 75% overlap of five-word shingles."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    tagger = toxicity.train_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out())
    )
    spans = _format_spans(F.col("toxic_spans"), "start", "end").alias("toxic_spans")
    scored = toxicity.score_toxicity(documents, tagger, threshold=0.3)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", spans
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, plus all spans to redact."""
    documents = read_table(spark, data_dir, "documents")
    spans_df = redaction.redact(documents, redaction.train_redactor(documents)).select(
        "doc_id", "pii_spans"
    )
    return spans_df.withColumn(
        "strict_spans", F.expr("filter(pii_spans, span -> span.strict)")
    ).select(
        "doc_id",
        *[
            F.expr(
                f"bigint(size(filter(strict_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in patterns.PII_KINDS
        ],
        F.sha2(_format_spans(F.col("strict_spans"), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("pii_spans"), "kind", "start", "end").alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search_graph(
        neighbours.build_graph(embeddings), embeddings.where("vec_id % 20 = 0"), k=20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that weights sources by the square root of their size."""
    documents = read_table(spark, data_dir, "documents")
    schedule = mixing.schedule_sources(
        documents, mixing.compute_temperature_weights(documents)
    )
    return schedule.select("doc_id", "source", *mixing.SCHEDULE_COLUMNS)


def packed_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in ascending id order, then read back a per-document summary."""
    output_dir = output_dir or make_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, END_OF_DOCUMENT_ID
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False).drop("file")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 or more words that repeat in the corpus, and summarize each document's remaining text."""
    cleaned = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def chat_round_trip(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Encode all conversations and any `extra_turns` as token ids and masks, decode them, and return digests."""
    turns = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    sequences = chat.format_conversations(
        turns if extra_turns is None else turns.unionByName(extra_turns)
    )
    return chat.compute_conversation_digests(chat.decode_conversations(sequences))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC records, storing duplicates as revisits, and summarize the reconstructed records."""
    archive = Archive(spark, output_dir or make_scratch_path(spark, "web-archive"))
    archive.add_pages(read_table(spark, data_dir, "pages"))
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": warc_records.base32_sha1("payload"),
    }
    parsed = (
        warc_records.parse_records(archive.records())
        .withColumns(payload_columns)
        .drop("payload", "url")
    )
    return warc_records.resolve_revisits(parsed, list(payload_columns)).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers, and score the links by their corpus frequency."""
    documents = read_table(spark, data_dir, "documents")
    tokenizers = TokenizerPair.from_files()
    return alignment.score_alignments(
        documents, alignment.count_links(documents, tokenizers), tokenizers
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = impact_index.build_index(read_table(spark, data_dir, "documents"))
    return ranked_search.search(index, read_table(spark, data_dir, "benchmark"), k=50)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        ),
        ",",
    )
