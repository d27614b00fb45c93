"""Mix sources according to target weights by sampling fixed-size blocks of words.

Each source's documents are shuffled, concatenated and split into equal-length blocks. A source is
then sampled for every slot of every output shard, so per-shard source counts are multinomial. A
source's n-th slot gets the n-th block of a pseudorandom permutation. This samples blocks without
replacement within each epoch, and the block index is the join key between slots and blocks.

No step collects a whole source, or the list of sources, on a single node. All randomness comes from
seeded hashes, and no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rint,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from crosspaths.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    null_to_empty,
    row_hash,
    uniform,
    row_struct,
)
from crosspaths.llm.offsets import with_offsets
from crosspaths.llm.source_targets import compute_source_targets
from crosspaths.operators.joins import join_on, salted_lookup
from crosspaths.session import shuffle_partitions
from crosspaths.sources.scratch import materialize, materialize_with_metrics, release

_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixLayout:
    """Block size, shard size and random seed for a mix."""

    block_words: int = 1_024
    shard_blocks: int = 1_024
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target``. ``pieces`` maps
    document spans to output positions: ``length`` words of ``doc_id``, beginning at word ``start``,
    are placed at word ``offset`` of ``slot`` in ``shard``, during the source's given ``epoch``.
    """

    sources: DataFrame
    pieces: DataFrame
    _docs: DataFrame
    _placed: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, taken`` for each input row.

        ``taken`` is the total number of words sampled from the document.
        """
        sampled_counts = self.pieces.groupBy("key", "origin").agg(
            F.sum("length").alias("taken")
        )
        docs_with_targets = salted_lookup(
            self._placed, self.sources, ["source"], col("key")
        )
        return (
            docs_with_targets.join(sampled_counts, ["key", "origin"], "left")
            .fillna(0, ["taken"])
            .select("key.doc_id", "source", "size", "source_size", "target", "taken")
        )

    def excerpts(self) -> DataFrame:
        """Return the mixed corpus in the input schema, one row per contiguous span and epoch.

        Fully sampled documents are returned unchanged, once per epoch. For partially sampled
        documents, ``text`` is the sampled span, from its first word to its last.
        """
        start = col("start")
        end = col("start") + col("length")
        doc_window = Window.partitionBy("key", "origin", "epoch").orderBy("start")
        is_new_span = ~lag(end).over(doc_window).eqNullSafe(start)
        spans = (
            self.pieces.withColumn("run", count_if(is_new_span).over(doc_window))
            .groupBy("key", "origin", "epoch", "run", "size")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        )
        docs = self._docs
        keyed_rows = docs.select(
            _row_key(docs).alias("key"), row_struct(docs).alias("row")
        )
        spaced_words = regexp_extract_all(
            "row.text", lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
        )
        sampled_words = F.slice(
            spaced_words, (start + 1).cast("int"), col("length").cast("int")
        )
        text = when(col("length") == col("size"), col("row.text")).otherwise(
            regexp_replace(array_join(sampled_words, ""), f"^{WHITESPACE_PATTERN}+", "")
        )
        return (
            keyed_rows.repartition("key")
            .dropDuplicates(["key"])
            .join(spans, "key")
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    layout: MixLayout = MixLayout(),
) -> MixResult:
    """Sample a mix from ``docs(doc_id, source, text)`` with ``volume`` times the input word count.

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size``, from which
    ``compute_source_targets`` derives each source's target. Each source is used for at most
    ``max_epochs`` epochs and contributes exactly its target, rounded half to even to a whole word.

    A null source is treated like any other source. Null and empty texts have no words and are never
    sampled, and long texts span multiple blocks. Duplicate rows and rows with a null or non-unique
    id each count as a separate document. Ties on id and size are broken by a hash of the full row.
    Other columns are passed through. Empty input produces an empty mix. The result is deterministic
    for the given rows and layout, regardless of input partitioning.
    """
    doc_sizes = materialize(
        docs.select(
            _row_key(docs).alias("key"),
            col("source").cast("string").alias("source"),
            regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        ),
        "sizes",
    )
    sources = compute_source_targets(doc_sizes, weight, volume, max_epochs)
    sort_keys = [xxhash64(lit(layout.seed), "key.doc_id", "size"), "key"]
    doc_offsets = materialize(
        with_offsets(doc_sizes, sort_keys, ["source"], origin=col("size")), "streams"
    )
    release(doc_sizes)

    # Force a sort-merge join: Spark estimates the size of the slots from the counts they are
    # exploded from, and would otherwise broadcast them.
    slots = _fill_slots(_sample_slot_sources(sources, layout), layout).hint("merge")
    pieces = (
        join_on(
            _split_into_blocks(doc_offsets, layout.block_words),
            slots,
            ["source", "block"],
        )
        .withColumn("length", least("length", col("n_words") - col("offset")))
        .filter(col("length") > 0)
        .withColumn("doc_id", col("key.doc_id"))
        .drop("n_words")
    )
    return MixResult(sources, pieces, docs, doc_offsets)


def permuted_index(index: Column, n: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``n - 1`` determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table
    and works for any ``n``. Each round pairs up the indices, and a hash bit decides whether each
    pair swaps.
    """

    def apply_round(current: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), n) - current, n)
        return when(
            xxhash64(key, round_index, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per block it overlaps in its source's word stream."""
    doc_start = col("origin")
    doc_end = col("origin") + col("size")
    block_start = col("block") * block_words
    overlap_start = greatest(doc_start, block_start)
    blocks = sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    return (
        doc_offsets.filter(col("size") > 0)
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "start": overlap_start - doc_start,
                "offset": overlap_start - block_start,
                "length": least(doc_end, block_start + block_words) - overlap_start,
            }
        )
    )


def _sample_slot_sources(sources: DataFrame, layout: MixLayout) -> DataFrame:
    """Return one row per slot with its ``shard``, sampled source and per-source ``draw`` index.

    Independent sampling misses each source's block quota by about the quota's square root. Draws
    over the quota are dropped, and a few trailing shards top up the undersampled sources.
    """
    quota = col("quota")
    quotas = sources.withColumn(
        "quota", _required_block_count(layout.block_words)
    ).filter(quota > 0)
    quota_offsets, totals = materialize_with_metrics(
        with_offsets(quotas, ["source_no"], first_ticket=quota),
        "urn",
        n_sources=count("*"),
        n_slots=coalesce(F.sum(quota), lit(0)),
    )
    n_shards = -(-totals["n_slots"] // layout.shard_blocks)
    trailing_counts = quota_offsets.withColumns(
        {"shard": lit(n_shards), "count": quota}
    )
    counts = _sample_multinomial_counts(quota_offsets, layout, **totals).unionByName(
        trailing_counts
    )

    first = col("first")
    stop = col("stop")
    is_trailing = col("shard") == n_shards
    draw_ranges, shortfall = materialize_with_metrics(
        with_offsets(counts, ["shard"], ["source_no"], first=col("count"))
        .withColumn("stop", least(first + col("count"), quota))
        .filter(first < stop),
        "draws",
        n_slots=coalesce(F.sum(when(is_trailing, stop - first)), lit(1)),
    )
    n_trailing = -(-shortfall["n_slots"] // layout.shard_blocks)
    trailing_index = pmod(
        xxhash64(lit(layout.seed), "source_no", "draw"), lit(n_trailing)
    )
    return (
        draw_ranges.repartition(shuffle_partitions(draw_ranges), "shard", "source_no")
        .withColumn("draw", explode(sequence(first, stop - 1)))
        .withColumn(
            "shard", col("shard") + when(is_trailing, trailing_index).otherwise(0)
        )
    )


def _sample_multinomial_counts(
    quota_offsets: DataFrame, layout: MixLayout, n_sources: int, n_slots: int
) -> DataFrame:
    """Sample a source for each slot, weighted by quota, and count slots per shard and source.

    Each slot draws a random integer ``ticket``, and each source covers an interval of tickets as
    long as its quota. They are matched with a binned range join that uses at least as many bins as
    sources, so each slot joins to about two candidate sources on average.
    """
    bin_width = max(n_slots // max(n_sources, 4 * shuffle_partitions(quota_offsets)), 1)
    first = col("first_ticket")
    last = col("first_ticket") + col("quota") - 1
    source_bins = quota_offsets.withColumn(
        "range", explode(sequence(_div(first, bin_width), _div(last, bin_width)))
    )
    return (
        quota_offsets.sparkSession.range(n_slots)
        .withColumn("ticket", floor(uniform(lit(layout.seed), "id") * n_slots))
        .withColumn("range", _div(col("ticket"), bin_width))
        .join(source_bins, "range")
        .filter(col("ticket").between(first, last))
        .groupBy(
            _div(col("id"), layout.shard_blocks).alias("shard"), *quota_offsets.columns
        )
        .count()
    )


def _fill_slots(draws: DataFrame, layout: MixLayout) -> DataFrame:
    """Assign a block to each slot, along with the words remaining in its source's target.

    A source's final block may be partial. A partial block always comes last in its epoch, so the
    number of words preceding any draw can be computed directly.
    """
    draw, epoch, position, size = map(col, ("draw", "epoch", "turn", "source_size"))
    n_full = _div(size, layout.block_words)
    n_blocks = _ceil_div(size, layout.block_words)
    seed = lit(layout.seed)
    permuted_block = permuted_index(position, col("n_full"), col("pass_key"))
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(seed, "source_no", draw), "source_no", draw
    )
    return (
        draws.withColumns({"epoch": _div(draw, n_blocks), "turn": draw % n_blocks})
        .withColumns({"n_full": n_full, "pass_key": xxhash64(seed, "source_no", epoch)})
        .withColumn(
            "block", when(position < col("n_full"), permuted_block).otherwise(position)
        )
        .withColumn(
            "n_words",
            _target_word_count() - epoch * size - position * layout.block_words,
        )
        .withColumn("slot", row_number().over(shard_window) - 1)
        .select("shard", "slot", "source", "epoch", "block", "n_words")
    )


def _target_word_count() -> Column:
    return rint("target").cast("long")


def _required_block_count(block_words: int) -> Column:
    size = greatest("source_size", lit(1))
    full_epochs = _div(_target_word_count(), size)
    remaining_words = _target_word_count() % size
    return full_epochs * _ceil_div(size, block_words) + _ceil_div(
        remaining_words, block_words
    )


def _row_key(docs: DataFrame) -> Column:
    return struct("doc_id", row_hash(docs).alias("row_hash"))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _div(dividend + (divisor - 1), divisor)
