"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling in pure Spark SQL.

Each source's documents are randomly ordered. Each document is exactly one block, the unit of scheduling.
Block `j` (zero-based) of a source with share `w` is released at slot `floor(j / w)` and due before slot
`ceil((j + 1) / w)`. Each slot is assigned to the released block with the earliest deadline. As a result, in
any prefix of the mixture, each source deviates from its share by less than one block (Baruah et al., 1996).

Spans of slots are scheduled in parallel, with the same result as scheduling all slots sequentially.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.operators.relational import lookup, hint_no_broadcast, add_running_total
from claimsieve.sources.staging import materialize

SCHEDULE_COLUMNS = (
    "target",
    "share",
    "block",
    "release",
    "deadline",
    "slot",
    "selected",
)
_ROWS_PER_RANGE = 100_000
_MIN_RANGE_BITS = 8
_BLOCK_FRACTION_SCALE = 1_000_000
_RELEASE_AND_DEADLINE = (
    "block * n_slots DIV quota AS release",
    "((block + 1) * n_slots + quota - 1) DIV quota AS deadline",
)

# Assign each block in `queue`, in order, to the first free position at or after `wanted`, out of `width` positions.
# Returns each block's position, or -1 if none was free.
_FIRST_FIT_SQL = """
    aggregate(
        queue.wanted,
        named_struct('places', repeat('.', {width}), 'picks', cast(array() AS array<int>)),
        (state, wanted) -> transform(
            array(locate('.', state.places, int(wanted) + 1)),
            pick -> named_struct(
                'places', if(pick = 0, state.places, overlay(state.places, '#', pick)),
                'picks', array_append(state.picks, pick - 1)
            )
        )[0],
        state -> state.picks
    )
"""


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> DataFrame:
    """Return a `weight` per `source` that downweights large sources without repeating any document.

    The corpus is allocated to sources in proportion to their size raised to `exponent`. Size is measured
    in characters unless `size` is given. A source's weight is the expected number of documents needed to
    fill its allocation, clamped between 1 and its document count. A null or empty text has size 1.
    """
    size = F.greatest(
        (F.length("text") if size is None else size).cast("long"), F.lit(1)
    )
    sources = documents.groupBy("source").agg(
        F.sum(size).alias("supply"), F.count("*").alias("n_rows")
    )
    sources = materialize(sources, "source-sizes")
    scale = sources.agg(F.sum("supply") / F.sum(F.pow("supply", exponent))).scalar()
    sample_fraction = F.least(
        F.pow("supply", exponent) * scale / F.col("supply"), F.lit(1.0)
    )
    return sources.select(
        "source",
        F.greatest(F.round(F.col("n_rows") * sample_fraction), F.lit(1.0)).alias(
            "weight"
        ),
    )


def schedule_sources(
    documents: DataFrame, weights: DataFrame, cycle_slots: int = 1024, seed: int = 0
) -> DataFrame:
    """Return every row of `documents` with its position in the mixture defined by `weights` (source, weight).

    Adds `SCHEDULE_COLUMNS`, replacing any existing columns of the same name: the source's `target` and
    actual `share` of the rows, the row's `block` index within its source, its `release`, `deadline` and
    `slot`, and whether it is `selected`. The selected rows, ordered by slot, form the longest mixture that
    all sources can supply without repeating a document. Deadline ties are broken by source name.

    Weights need not sum to 1. Each source's quota is within one document of its exact allocation, and is
    at least one. The schedule repeats for rows beyond the quota. Each source is scheduled individually,
    regardless of the number of sources. `cycle_slots` is the minimum number of slots processed together
    and does not affect the result.

    A null source is treated like any other. Multiple weights for a source are summed. A source without a
    positive, finite weight has a null schedule and is not selected. Null, empty and very long texts,
    duplicate rows and rows without an id each take one slot. Empty input returns an empty result.
    """
    if cycle_slots < 1:
        raise ValueError("cycle_slots must be positive")
    passthrough = {
        f"_{n}": name
        for n, name in enumerate(documents.columns)
        if name.lower() not in SCHEDULE_COLUMNS
    }
    keyed_df = documents.select(
        *[F.col(f"`{name}`").alias(alias) for alias, name in passthrough.items()],
        F.struct("source").alias("key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    sources = materialize(_allocate_quotas(keyed_df, weights), "shares")
    max_source_rows, n_slots = (
        value or 0 for value in sources.agg(F.max("n_rows"), F.sum("quota")).first()
    )
    range_bits = max(_MIN_RANGE_BITS, (max_source_rows // _ROWS_PER_RANGE).bit_length())
    # Cast to decimal because the block index times the slot count can overflow 64 bits.
    sources = sources.select(
        "key", "target", "quota", F.lit(n_slots).cast("decimal(19, 0)").alias("n_slots")
    )
    slots = materialize(
        _schedule_earliest_deadline_first(sources, n_slots, cycle_slots), "slots"
    )

    scheduled = (
        lookup(_with_source_row_index(keyed_df, range_bits), sources, "key")
        .withColumn("block", F.expr("if(quota > 0, rows_before, NULL)"))
        .withColumn("turn", F.expr("coalesce(block % quota, rows_before)"))
    )
    return lookup(scheduled, hint_no_broadcast(slots), ["key", "turn"]).selectExpr(
        *[f"{alias} AS `{name}`" for alias, name in passthrough.items()],
        "target",
        "quota / double(n_slots) AS share",
        "block",
        *_RELEASE_AND_DEADLINE,
        "block DIV quota * bigint(n_slots) + slot AS slot",
        "coalesce(block < quota, false) AS selected",
    )


def mix_sources(documents: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """Return the rows selected by `schedule_sources`, in mixture order and with their original columns."""
    packed = documents.select(
        "doc_id", "text", "source", F.struct("*").dropFields("text").alias("row")
    )
    mixture = (
        schedule_sources(packed, weights, seed=seed).where("selected").orderBy("slot")
    )
    return mixture.select(
        [
            name if name == "text" else F.col("row")[name].alias(name)
            for name in documents.columns
        ]
    )


def _allocate_quotas(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the `target` share, block `quota` and `n_rows` for each source (`key`) with a valid weight.

    Fractional blocks are carried over from one source to the next, so that rounding errors do not
    accumulate in favour of many small sources.
    """
    weights = (
        weights.where("weight > 0 AND weight < double('inf')")
        .groupBy(F.struct("source").alias("key"))
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    sources = materialize(
        df.groupBy("key").agg(F.count("*").alias("n_rows")).join(weights, "key"),
        "supplies",
    )
    weight = F.col("weight")
    unit = _BLOCK_FRACTION_SCALE
    stats = sources.agg(
        F.struct(
            F.min(F.col("n_rows") / weight).alias("scale"), F.sum(weight).alias("sum")
        )
    ).scalar()
    raw_quota = F.round(stats["scale"] * weight * unit).cast("long")
    quotas = sources.withColumns(
        {
            "target": weight / stats["sum"],
            "due": F.least(raw_quota, F.col("n_rows") * unit),
        }
    )
    should_round_up = f"(carried + {unit // 2}) % {unit} < due % {unit}"
    return add_running_total(
        quotas, [], ["key"], F.col("due") % unit, "carried"
    ).selectExpr(
        "key",
        "target",
        f"greatest(due DIV {unit} + int({should_round_up}), 1) AS quota",
        "n_rows",
    )


def _schedule_earliest_deadline_first(
    sources: DataFrame, n_slots: int, min_width: int
) -> DataFrame:
    """Assign a `slot` to each block in a source's quota, identified by `key` and `turn`.

    Assigning each slot to the highest-priority released block is equivalent to assigning each block, in
    priority order, to the first free slot at or after its release. This runs in three passes, with blocks
    grouped into spans of `width` slots or bands of `width` blocks of adjacent priority.

    1. Run first-fit on each span using only the blocks released in it. Blocks that do not fit would not
       fit with a backlog from earlier spans either, so they are deferred to the next span. The rest fit
       alongside any backlog, up to the span's width (Dekel and Sahni, 1983).
    2. Only the number of free slots per span now matters, so each band allocates its share to its blocks.
    3. With every block assigned to a span, run first-fit within each span to get the final slots.
    """
    # This width keeps the number of (band, span) pairs roughly bounded by the number of blocks.
    width = max(min_width, isqrt(n_slots))
    n_spans = n_slots // width + 1
    n_partitions = min(
        n_spans, int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def assign_first_fit(
        blocks: DataFrame, group_col: str, start_expr: str
    ) -> DataFrame:
        columns = ["priority", "key", "turn", "release"]
        queue = F.sort_array(
            F.collect_list(F.struct(*columns, F.expr(start_expr).alias("wanted")))
        ).alias("queue")
        assignments = F.inline(
            F.arrays_zip("queue", F.expr(_FIRST_FIT_SQL.format(width=width)))
        ).alias("block", "place")
        queues = (
            blocks.repartition(n_partitions, group_col).groupBy(group_col).agg(queue)
        )
        return queues.select(group_col, assignments).select(
            group_col, "place", *[f"block.{name}" for name in columns]
        )

    # Of the blocks with the same release, at most the span's remaining slot count can fit, so defer the rest to
    # the next span up front. Every source releases a block at slot 0, so salt the first window to avoid skew.
    candidates = blocks = _rank_blocks(sources, width, n_partitions).withColumn(
        "span", F.expr(f"release DIV {width}")
    )
    for partition_cols in (["release", F.col("priority") % n_partitions], ["release"]):
        rank = (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy("priority"))
            - 1
        )
        candidates = candidates.withColumn("ahead", rank).where(
            f"release % {width} + ahead < {width}"
        )
    accepted = (
        assign_first_fit(candidates, "span", f"release % {width}")
        .where("place >= 0")
        .select("priority", "place")
    )
    blocks = blocks.join(hint_no_broadcast(accepted), "priority", "left")
    blocks = blocks.withColumn("span", F.expr("span + int(place IS NULL)"))
    blocks = materialize(
        blocks.drop("place").withColumn("band", F.expr(f"priority DIV {width}")),
        "waiting",
    )

    capacity = materialize(_compute_band_capacity(blocks, width, n_spans), "room")
    slots = capacity.where("until > since").selectExpr(
        "band", "span", "explode(sequence(since, until - 1)) AS place"
    )
    allocated = assign_first_fit(
        blocks.join(hint_no_broadcast(capacity), ["band", "span"]), "band", "since"
    )
    allocated = allocated.join(hint_no_broadcast(slots), ["band", "place"])

    assignments = assign_first_fit(
        allocated, "span", f"greatest(release - span * {width}, 0)"
    )
    return assignments.selectExpr("key", "turn", f"span * {width} + place AS slot")


def _rank_blocks(sources: DataFrame, width: int, n_partitions: int) -> DataFrame:
    """Expand quotas into blocks, each with a `release` and a unique `priority` ascending by deadline and source."""
    blocks = (
        sources.withColumn(
            "start", F.expr(f"explode(sequence(0L, quota - 1, {width}L))")
        )
        .repartition(n_partitions, "key", "start")
        .withColumn(
            "block",
            F.expr(f"explode(sequence(start, least(start + {width}, quota) - 1))"),
        )
        .selectExpr("key", "block AS turn", *_RELEASE_AND_DEADLINE)
        .orderBy("deadline", "key")
        .select(
            "key", "turn", "release", F.monotonically_increasing_id().alias("priority")
        )
    )
    return materialize(blocks, "blocks")


def _compute_band_capacity(blocks: DataFrame, width: int, n_spans: int) -> DataFrame:
    """Return the range [`since`, `until`) of each `band`'s slots, indexed in time order, that falls in each `span`.

    The number of slots a set of blocks has filled by the end of a span follows from its arrivals per span.
    A band's capacity is the number filled by it and all higher-priority bands, minus the number filled by
    the higher-priority bands alone.
    """
    band_window = Window.partitionBy("band").orderBy("span")
    span_end = (F.col("span") + 1) * width

    def count_idle_slots(arrivals: Column) -> Column:
        return F.greatest(
            F.max(span_end - F.sum(arrivals).over(band_window)).over(band_window),
            F.lit(0),
        )

    counts = blocks.groupBy("band", "span").agg(F.count("*").alias("own"))
    band_spans = (
        counts.select("band")
        .distinct()
        .withColumn("span", F.expr(f"explode(sequence(0L, {n_spans - 1}L))"))
    )
    return (
        band_spans.join(counts, ["band", "span"], "left")
        .fillna(0, "own")
        .withColumn(
            "joint", F.sum("own").over(Window.partitionBy("span").orderBy("band"))
        )
        .withColumn(
            "until",
            count_idle_slots(F.col("joint") - F.col("own"))
            - count_idle_slots(F.col("joint")),
        )
        .select(
            "band",
            "span",
            F.lag("until", 1, 0).over(band_window).alias("since"),
            "until",
        )
    )


def _with_source_row_index(df: DataFrame, range_bits: int) -> DataFrame:
    """Add `rows_before`, the zero-based row index within each source, ordered by the `draw` hash.

    The leading bits of the hash split each source into evenly sized ranges. Rows are numbered within each
    range and offset by the sizes of the preceding ranges, so a dominant source does not cause skew.
    """
    range_keys = ["key", "range"]
    df = df.withColumn("range", F.shiftright("draw", 64 - range_bits))
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("range")) - F.col(
        "count"
    )
    offsets = (
        df.groupBy(range_keys).count().select(*range_keys, offset.alias("range_start"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(range_keys).orderBy("draw")) - 1
    )
    return df.join(hint_no_broadcast(offsets), range_keys).withColumn(
        "rows_before", F.col("range_start") + local_index
    )
