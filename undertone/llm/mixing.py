"""Mix sources to target weights using a low-discrepancy schedule, entirely in the JVM."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    get,
    getbit,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    substr,
    try_divide,
    when,
    xxhash64,
)

from undertone.columns import quoted
from undertone.llm.tables import deduplicate_by_id
from undertone.llm.text import word_count
from undertone.operators.lookups import broadcast_if_small, join_lookup
from undertone.operators.ranking import exclusive_running_sum, totals_before
from undertone.sources.storage import stage

# Bin size used to turn the range join of points to source intervals into an equi-join.
_POINTS_PER_CELL = 1024


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mixture. All sizes are in words.

    ``sources`` has one row per ``source`` with its ``weight``, ``source_size`` and ``target``.
    ``documents`` has one row per ``doc_id`` with its ``source``, ``size``, ``source_size`` and
    ``target``. ``schedule`` defines the mixture: ordered by ``slot`` and ``position``, each row
    selects ``n_words`` words of ``doc_id`` starting at ``first_word``. A slot holds one block from
    one ``source``, ``epoch`` counts a document's previous uses, and slot numbers may have gaps.
    """

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of words sampled (``taken``), including repeats."""
        sampled_counts = self.schedule.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_counts, "doc_id", "left").fillna(0, "taken")

    def repeat(self, documents: DataFrame) -> DataFrame:
        """Return the mixture as whole documents, with one row for each time a document is sampled.

        A source's last sample may be partial; it counts if it covers at least half the document.
        """
        n_repeats = F.round(col("taken") / col("size")).cast("int")
        sampled_docs = self.usage().filter("taken > 0")
        ids = stage(
            sampled_docs.select(
                explode(array_repeat("doc_id", n_repeats)).alias("doc_id")
            )
        )
        mixed = deduplicate_by_id(documents).join(broadcast_if_small(ids), "doc_id")
        return mixed.select(*map(quoted, documents.columns))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 1,
) -> MixPlan:
    """Plan a mixture in which each ``source`` contributes words in proportion to its weight.

    The budget is ``budget_share`` times the corpus size, allocated by ``weights(source, weight)``.
    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the
    others. Each source's documents are reshuffled every epoch and packed into blocks of
    ``block_words`` until its target is met exactly. The van der Corput sequence then assigns slots
    to sources, so any contiguous range of the schedule approximates the target proportions.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    duplicate weight entries are summed. Null and empty texts have size 0 and are never sampled;
    long texts span multiple blocks. Ids follow ``deduplicate_by_id``. The result is deterministic
    for a given seed.
    """
    if budget_share < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "budget_share must be 0 or more, max_epochs and block_words 1 or more."
        )
    unique_docs = deduplicate_by_id(documents.select("doc_id", "text", "source"))
    doc_sizes = stage(
        unique_docs.select("doc_id", _source_key(), word_count("text").alias("size"))
    )
    targets = _compute_targets(doc_sizes, weights, budget_share, max_epochs)
    sources = stage(_with_intervals(targets, block_words))
    docs_with_targets = join_lookup(doc_sizes, sources, ["source_key"])
    schedule = _pack_blocks(docs_with_targets, block_words, seed).join(
        _assign_slots(sources), ["source_key", "block"]
    )
    return MixPlan(
        sources.select("source", "weight", "source_size", "target"),
        docs_with_targets.select("doc_id", "source", "size", "source_size", "target"),
        schedule.select(
            "slot", "position", "source", "doc_id", "epoch", "first_word", "n_words"
        ),
    )


def assign_cyclic_weights(
    documents: DataFrame, pattern: tuple[float, ...]
) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(array(*map(lit, pattern)), source_index % len(pattern))
    return documents.select("source").distinct().withColumn("weight", weight)


def _source_key() -> Column:
    """Encode the source as a non-null join key so that joins retain the null source."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(cap, weight * level)``.

    Sources saturate in order of cap / weight. Each source yields a candidate level by assuming
    that exactly the preceding sources are capped. No candidate exceeds the true level and one
    equals it, so the maximum is used.
    """
    positive_weights = weights.filter(col("weight") > 0).groupBy(_source_key())
    cap = col("source_size") * max_epochs
    weight = col("weight")
    saturation_order = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source_key"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(
        full_window
    ) * budget_share - exclusive_running_sum(cap, saturation_order)
    remaining_weight = F.sum(weight).over(full_window) - exclusive_running_sum(
        weight, saturation_order
    )
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    return (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.agg(F.sum(weight).cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .fillna(0.0, "weight")
        .withColumn(
            "level", when(weight > 0, try_divide(remaining_budget, remaining_weight))
        )
        .withColumn("target", least(cap, weight * level))
        .withColumn(
            "source", when(col("source_key") != "", substr("source_key", lit(2)))
        )
        .drop("level")
    )


def _with_intervals(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign consecutive intervals to the sources: their cumulative weights, measured in blocks."""
    return (
        targets.withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_blocks", _floor_div(col("quota") + block_words - 1, block_words))
        .withColumn(
            "first_point",
            exclusive_running_sum(col("n_blocks"), Window.orderBy("source_key")),
        )
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign a schedule ``slot`` to each ``block`` of each source.

    The first 2^b van der Corput points, scaled by 2^b, are the bit-reversed slot numbers. They
    form a permutation, so each source's interval gets exactly one slot per block.
    """
    n_bits = ((sources.agg(F.sum("n_blocks")).first()[0] or 1) - 1).bit_length()
    reversed_bits = [
        getbit("id", lit(b)).cast("long") * 2 ** (n_bits - 1 - b) for b in range(n_bits)
    ]
    points = (
        sources.sparkSession.range(2**n_bits)
        .select(col("id").alias("slot"), sum(reversed_bits, lit(0)).alias("point"))
        .withColumn("cell", _floor_div(col("point"), _POINTS_PER_CELL))
    )
    first_point = col("first_point")
    last_point = col("first_point") + col("n_blocks") - 1
    cells = sequence(
        _floor_div(first_point, _POINTS_PER_CELL),
        _floor_div(last_point, _POINTS_PER_CELL),
    )
    intervals = sources.filter("n_blocks > 0").select(
        "source_key", "first_point", "n_blocks", explode(cells).alias("cell")
    )
    assigned_slots = (
        join_lookup(points, intervals, ["cell"], salt_by="slot")
        .filter(col("point").between(first_point, last_point))
        .select("source_key", "slot")
    )
    return totals_before(assigned_slots, ["source_key"], ["slot"], {"block": lit(1)})


def _pack_blocks(
    docs_with_targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Pack each source's shuffled documents into blocks, with one row per document segment."""
    last_epoch = _floor_div(col("quota") - 1, col("source_size"))
    doc_epochs = (
        docs_with_targets.filter("size > 0 AND quota > 0")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch.cast("int"))))
        .select("source_key", "source", "quota", "doc_id", "size", "epoch")
    )
    shuffle_order = ["epoch", xxhash64("doc_id", "epoch", lit(seed)), "doc_id"]
    offset = col("offset")
    end = least(offset + col("size"), "quota")
    spanned_blocks = sequence(
        _floor_div(offset, block_words), _floor_div(end - 1, block_words)
    )
    block_start = col("block") * block_words
    start = greatest(offset, block_start)
    return (
        totals_before(
            doc_epochs, ["source_key"], shuffle_order, {"offset": col("size")}
        )
        .filter(offset < col("quota"))
        .withColumn("block", explode(spanned_blocks))
        .withColumn("position", start - block_start)
        .withColumn("first_word", start - offset)
        .withColumn("n_words", least(end, block_start + block_words) - start)
    )


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
