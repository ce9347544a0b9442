"""Find benchmark passages in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. A document contains the window only if it has
all of them, so the prefix filter needs just one shingle: the least frequent in the corpus. That
shingle is the join key between documents and windows. Length and position filters discard candidates
where the window would not fit, and the rest are verified word by word.

Documents are never shuffled: the scan emits only the context words around each candidate prefix shingle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.batches import (
    Columns,
    select_texts_with_id,
    to_list_array,
    map_slices,
    concat_ranges,
    to_struct_array,
)
from claimsieve.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from claimsieve.operators.relational import lookup
from claimsieve.sources.staging import materialize, materialize_result

_WINDOW_SCHEMA = "item_id string, words array<string>, width int, shingles array<long>"
_PROBE_SCHEMA = "doc_id long, n_words long, probes array<struct<shingle:long,at:long,lead:long,context:array<string>>>"


class _ShingleBloomFilter:
    """A blocked Bloom filter capped at 16 MB regardless of benchmark size.

    It has no false negatives. False positives are removed by the subsequent join.
    """

    MAX_CELL_BITS = 21
    SHIFTS = (40, 46, 52, 58)

    def __init__(self, shingles: DataFrame) -> None:
        count, self.widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        self.cells = np.zeros(
            1 << min(count.bit_length() + 2, self.MAX_CELL_BITS), np.int64
        )
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in self.SHIFTS
        )
        block_idx = F.col("shingle").bitwiseAND(len(self.cells) - 1).alias("cell")
        blocks = (
            shingles.groupBy(block_idx)
            .agg(F.bit_or(F.expr(bitmask_expr)).alias("bits"))
            .toArrow()
        )
        self.cells[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()

    def find(self, words: TokenizedTexts) -> np.ndarray:
        """Return the shingles that pass the filter, in text order, as three rows: start index, width and hash."""
        candidates = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            starts = words.runs(width)[0]
            hashes = words.run_hashes(width)[starts]
            for shift in self.SHIFTS:
                matches = np.flatnonzero(
                    self.cells[hashes & (len(self.cells) - 1)] >> (hashes >> shift & 63)
                    & 1
                )
                starts, hashes = starts[matches], hashes[matches]
            candidates.append(np.stack([starts, np.full_like(starts, width), hashes]))
        candidates = np.hstack(candidates)
        return candidates[:, np.argsort(candidates[0])]


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
) -> DataFrame:
    """Find document spans that match `window_words` consecutive words of a `benchmark` (item_id, text) row.

    Returns one row per `doc_id`: `n_words`, the matched `spans` (zero-based word offsets, end exclusive),
    `n_hit`, the sorted `item_ids` as strings, and `contaminated`. An item shorter than a window counts as
    a single window. The full text is tokenized into runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. `shingle_words` only affects performance.

    Null text in either input is treated as empty. Items with a null id still match but are not listed.
    Documents with a null id are dropped, and rows that share an id count as one document or item. Other
    columns are ignored. An empty benchmark matches nothing, and empty `documents` produce no rows.
    """
    if not 0 < shingle_words <= window_words:
        raise ValueError("A shingle must have at least one word and fit into a window")
    sizes = {"window_words": window_words, "shingle_words": shingle_words}
    build = partial(_compute_overlap, select_texts_with_id(documents), benchmark, sizes)
    return materialize_result(documents.sparkSession, build, "benchmark-overlap")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of `documents` that `find_benchmark_overlap` reports as uncontaminated."""
    clean_ids = (
        find_benchmark_overlap(documents, benchmark, window_words)
        .where("NOT contaminated")
        .select("doc_id")
    )
    return documents.join(clean_ids, documents.doc_id == clean_ids.doc_id, "left_semi")


def _compute_overlap(
    texts: DataFrame, benchmark: DataFrame, sizes: dict[str, int]
) -> DataFrame:
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "coalesce(text, '') AS text"
    )
    windows = map_slices(items, partial(_extract_windows, **sizes), _WINDOW_SCHEMA)
    windows = materialize(
        windows.withColumn(
            "window_id", F.unhex(F.sha2(F.array_join("words", " "), 256))
        ),
        "windows",
    )

    prefixes = materialize(_select_rarest_shingles(windows, texts), "prefixes")
    extract_probes = partial(
        _extract_probes, screen=_ShingleBloomFilter(prefixes), **sizes
    )
    doc_probes = materialize(map_slices(texts, extract_probes, _PROBE_SCHEMA), "probes")
    in_bounds = F.expr("offset <= lead AND end <= n_words")
    words_match = F.expr("slice(context, lead - offset + 1, size(words)) = words")
    matches = materialize(
        doc_probes.select("doc_id", "n_words", F.inline("probes"))
        .join(prefixes, "shingle")
        .withColumns(
            {"start": F.expr("at - offset"), "end": F.expr("at - offset + size(words)")}
        )
        .where(F.when(in_bounds, words_match))
        .select("doc_id", "window_id", "start", "end"),
        "hits",
    )

    item_ids = (
        matches.select("doc_id", "window_id")
        .distinct()
        .join(windows, "window_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        doc_probes.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"))
        .join(_merge_spans(matches), "doc_id", "left")
        .join(item_ids, "doc_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn(
            "n_hit",
            F.expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def _extract_windows(
    items: pa.RecordBatch, window_words: int, shingle_words: int
) -> Columns:
    """Extract the sliding windows of each benchmark item, with their shingle hashes in order."""
    words = TokenizedTexts(pc.ascii_lower(items["text"]), ALPHANUMERIC_TABLE)
    starts = concat_ranges(
        words.firsts, np.clip(words.counts - window_words + 1, 1, words.counts)
    )
    item_indices = words.owners[starts]
    lengths = np.minimum(words.counts[item_indices], window_words)
    widths = np.minimum(lengths, shingle_words)
    n_shingles = lengths - widths + 1
    hashes_by_width = np.stack(
        [words.run_hashes(width) for width in range(1, shingle_words + 1)]
    )
    return {
        "item_id": items["item_id"].take(item_indices),
        "words": to_list_array(lengths, words.strings(concat_ranges(starts, lengths))),
        "width": widths,
        "shingles": to_list_array(
            n_shingles,
            hashes_by_width[
                np.repeat(widths - 1, n_shingles), concat_ranges(starts, n_shingles)
            ],
        ),
    }


def _select_rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """For each distinct window, select the `shingle` with the lowest corpus frequency and its `offset`."""
    shingles = windows.select(
        "window_id",
        "words",
        "width",
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    count_shingles = partial(_count_shingles, screen=_ShingleBloomFilter(shingles))
    counts = map_slices(texts.select("text"), count_shingles, "shingle long, uses long")
    counts = counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    rarest = F.min(
        F.struct(F.coalesce("uses", F.lit(0)), "shingle", "offset", "width", "words")
    )
    return (
        lookup(shingles, counts, "shingle")
        .groupBy("window_id")
        .agg(
            *[
                rarest[name].alias(name)
                for name in ("shingle", "offset", "width", "words")
            ]
        )
    )


def _count_shingles(batch: pa.RecordBatch, screen: _ShingleBloomFilter) -> Columns:
    _, _, hashes = screen.find(
        TokenizedTexts(pc.ascii_lower(batch["text"]), ALPHANUMERIC_TABLE)
    )
    return dict(zip(("shingle", "uses"), np.unique(hashes, return_counts=True)))


def _extract_probes(
    batch: pa.RecordBatch,
    screen: _ShingleBloomFilter,
    window_words: int,
    shingle_words: int,
) -> Columns:
    """Extract the position (`at`) of each candidate prefix shingle, with enough context to verify a window.

    `lead` is the number of context words before the shingle. A shingle shorter than `shingle_words`
    covers an entire item and needs no surrounding context.
    """
    words = TokenizedTexts(pc.ascii_lower(batch["text"]), ALPHANUMERIC_TABLE)
    starts, widths, hashes = screen.find(words)
    doc_indices = words.owners[starts]
    positions = starts - words.firsts[doc_indices]
    margins = np.where(widths == shingle_words, window_words - shingle_words, 0)
    n_preceding = np.minimum(margins, positions)
    lengths = n_preceding + np.minimum(
        widths + margins, words.counts[doc_indices] - positions
    )
    contexts = to_list_array(
        lengths, words.strings(concat_ranges(starts - n_preceding, lengths))
    )
    probes = to_struct_array(
        shingle=hashes, at=positions, lead=n_preceding, context=contexts
    )
    probe_counts = np.bincount(doc_indices, minlength=batch.num_rows)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "probes": to_list_array(probe_counts, probes),
    }


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into sorted `spans` for each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn(
            "start", F.max(F.when(F.col("opens"), F.col("start"))).over(window_spec)
        )
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
