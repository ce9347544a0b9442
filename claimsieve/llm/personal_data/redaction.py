"""PII redaction using strict pattern matches and a boosted-tree classifier for other candidate spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.batches import Columns, add_text_columns, counts_to_offsets
from claimsieve.llm.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    find_threshold_for_precision,
)
from claimsieve.llm.personal_data.candidates import (
    CONTEXT_CHARS,
    PREFILTER_PATTERN,
    extract_features,
    find_address_candidates,
)
from claimsieve.llm.personal_data.examples import generate_synthetic_examples
from claimsieve.llm.personal_data.numbers import find_number_candidates
from claimsieve.llm.personal_data.patterns import PII_KINDS, Span, find_strict_spans
from claimsieve.llm.sampling import SampleLimit, fit_on_sample

PROSE_SAMPLE_LIMIT = SampleLimit(documents=2_000, text_bytes=1 << 20)
_CANDIDATES_PER_BATCH = 20_000
_REDACTION_SCHEMA = "pii_spans array<struct<kind:string,start:long,end:long,probability:double,strict:boolean>>, redacted string"


@dataclass(frozen=True)
class Redactor:
    """A calibrated boosted-tree classifier and the redaction probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


class Candidates(NamedTuple):
    """A batch of candidate spans as parallel arrays of text indices, offsets and feature vectors."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @property
    def kinds(self) -> np.ndarray:
        """Each candidate's kind as an index into `PII_KINDS`."""
        return self.features[:, 0]

    def span(self, row: int) -> Span:
        """Return the candidate at `row` as a `Span`."""
        return Span(
            PII_KINDS[self.kinds[row]], int(self.starts[row]), int(self.ends[row])
        )


def iter_candidate_batches(texts: Sequence[str]) -> Iterator[Candidates]:
    """Yield all address and number candidates in `texts`, in batches of bounded size."""
    addresses = (
        (text_idx, span)
        for text_idx, text in enumerate(texts)
        for span in find_address_candidates(text)
    )
    rows = (
        (text_idx, span.start, span.end, extract_features(texts[text_idx], span))
        for text_idx, span in addresses
    )
    while batch_rows := list(islice(rows, _CANDIDATES_PER_BATCH)):
        yield Candidates(*map(np.array, zip(*batch_rows)))
    text_offsets = (
        counts_to_offsets([len(text) + CONTEXT_CHARS for text in texts]) + CONTEXT_CHARS
    )
    for starts, ends, features in find_number_candidates(
        ("\n" * CONTEXT_CHARS).join(["", *texts, ""])
    ):
        text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
        yield Candidates(
            text_indices,
            starts - text_offsets[text_indices],
            ends - text_offsets[text_indices],
            features,
        )


def fit_redactor(
    examples: Iterable[tuple[str, list[Span]]], precision: float = 0.99
) -> Redactor:
    """Fit a redactor on texts labelled with ground-truth spans.

    The trees are trained on 75% of the texts. The rest are held out to calibrate probabilities and choose
    each kind's threshold for the target `precision`. A kind that misses the target adds no predicted spans.
    """
    examples = list(examples)
    batches = [
        batch
        for batch in iter_candidate_batches([text for text, _ in examples])
        if len(batch.texts)
    ]
    if not batches:
        raise ValueError("The examples hold nothing that looks like personal data")
    candidates = Candidates(*map(np.concatenate, zip(*batches)))
    labels = np.array(
        [
            candidates.span(row) in examples[text_idx][1]
            for row, text_idx in enumerate(candidates.texts)
        ]
    )
    features = candidates.features
    holdout = candidates.texts % 4 == 3
    trees = fit_boosted_trees(features[~holdout], labels[~holdout]).calibrated(
        features[holdout], labels[holdout]
    )
    probabilities = trees.probabilities(features)
    kind_masks = {
        kind: holdout & (candidates.kinds == kind_idx)
        for kind_idx, kind in enumerate(PII_KINDS)
    }
    thresholds = {
        kind: find_threshold_for_precision(probabilities[mask], labels[mask], precision)
        for kind, mask in kind_masks.items()
    }
    return Redactor(trees, thresholds)


def train_redactor(
    documents: DataFrame, sample_limit: SampleLimit = PROSE_SAMPLE_LIMIT
) -> Redactor:
    """Train a redactor on synthetic PII injected into a document sample capped by `sample_limit`."""

    def fit(sample: pa.Table) -> Redactor:
        return fit_redactor(generate_synthetic_examples(sample["text"].to_pylist()))

    return fit_on_sample(
        fit, documents, documents.selectExpr("doc_id", "0 AS label"), sample_limit
    )


def redact(documents: DataFrame, redactor: Redactor) -> DataFrame:
    """Add `pii_spans` and `redacted`, the full text with each span replaced by a tag such as `[EMAIL]`.

    Spans have `kind`, `start` and `end` (code points, end exclusive), `probability` and `strict`, and are
    ordered by `PII_KINDS`, then start. Strict spans are always included. Candidates that meet their threshold
    are added by descending probability, then descending length, unless they overlap a selected span.

    Null text is treated as empty. Results depend only on the text, so duplicate rows get identical results.
    Existing columns with either output name are overwritten; others are preserved. Empty input gives an empty result.
    """
    spans_df = add_text_columns(
        documents, partial(find_spans, redactor=redactor), _REDACTION_SCHEMA
    )
    return spans_df.withColumn("redacted", F.coalesce("redacted", "text", F.lit("")))


def find_spans(texts: pa.Array, redactor: Redactor) -> Columns:
    """Return `pii_spans` and `redacted` for each text. `redacted` is null if no spans are found."""
    text_indices = np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    matched_texts = texts.take(text_indices).to_pylist()
    thresholds = np.array([redactor.thresholds[kind] for kind in PII_KINDS])
    candidates_by_text = [[] for _ in matched_texts]
    for batch in iter_candidate_batches(matched_texts):
        probabilities = redactor.trees.probabilities(batch.features)
        for row in np.flatnonzero(probabilities >= thresholds[batch.kinds]):
            span = batch.span(row)
            candidates_by_text[batch.texts[row]].append(
                (float(probabilities[row]), span.end - span.start, span)
            )

    result = {"pii_spans": [[]] * len(texts), "redacted": [None] * len(texts)}
    for text_idx, text, candidates in zip(
        text_indices, matched_texts, candidates_by_text
    ):
        if spans := _select_spans(text, candidates):
            result["pii_spans"][text_idx], result["redacted"][text_idx] = (
                spans,
                _replace_spans_with_tags(text, spans),
            )
    return result


def _select_spans(text: str, candidates: list[tuple[float, int, Span]]) -> list[tuple]:
    """Select all strict spans, then greedily add non-overlapping candidates by descending probability."""
    ranked_spans = [(*span, 1.0, True) for span in find_strict_spans(text)]
    ranked_spans += [
        (*span, probability, False)
        for probability, _, span in sorted(candidates, reverse=True)
    ]
    covered, spans = np.zeros(len(text), np.bool_), []
    for kind, start, end, probability, strict in ranked_spans:
        if strict or not covered[start:end].any():
            covered[start:end] = True
            spans.append((kind, start, end, probability, strict))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _replace_spans_with_tags(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if end > position:
            parts += [text[position:start], f"[{kind.upper()}]"]
            position = end
    return "".join([*parts, text[position:]])
