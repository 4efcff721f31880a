"""Mix sources according to target weights, in fixed-length token blocks.

Each source's documents are concatenated and split into blocks. Every output shard samples
per-source counts from a multinomial, its slots are mapped to block indices by each source's
pseudorandom permutation, and blocks are joined to slots on that index. These steps use only token
counts; the text is joined once, at the end. Tokens are words separated by ASCII whitespace.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
)

from voltape.llm.corpus import document_key, deduplicate_documents, uniform
from voltape.llm.draws import SamplingSchedule, allocate_with_caps
from voltape.llm.texts import map_texts, encode_utf8
from voltape.operators.groups import join_groups
from voltape.workspace.scratch import materialize

MAX_SOURCES = 100_000

_BUCKETS_PER_PARTITION = 8
_SLOTS_SCHEMA = (
    "shard long, slot long, source string, epoch long, block long, n_tokens long"
)


@dataclass(frozen=True)
class TokenStreams:
    """Documents concatenated into one token stream per source.

    ``layout`` holds each row's key, source, size and starting token offset. ``sizes`` maps each
    source to its token count, with sources in code point order and null last.
    """

    docs: DataFrame
    layout: DataFrame
    sizes: dict[str | None, int]


def build_token_streams(docs: DataFrame, seed: int = 0) -> TokenStreams:
    """Arrange each source's documents (doc_id, text, source) in a seeded pseudorandom order.

    Duplicate rows are kept. Null is treated as a separate source, and a null text has size 0.
    Raises ValueError above ``MAX_SOURCES`` sources, because the source list is sent to tasks.

    To avoid sorting a whole source in one task, the order is split into range buckets, and only
    the bucket totals are combined to compute global offsets.
    """
    size = map_texts("text", _count_words, "long").alias("size")
    source = col("source").cast("string").alias("source")
    doc_sizes = materialize(
        docs.select(document_key("source").alias("key"), source, size)
    )
    sizes = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} different values")
    n_buckets = _BUCKETS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = uniform("key", lit(seed))
    bucketed = doc_sizes.withColumn("lane", floor(sort_key * n_buckets))
    buckets = bucketed.groupBy("source", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "source", "lane", _cumulative_offset(["source"], "lane").alias("lane_offset")
    )
    bucketed = bucketed.withColumn(
        "offset", _cumulative_offset(["source", "lane"], sort_key, "key")
    )
    layout = join_groups(bucketed, buckets, ["source", "lane"]).select(
        "key", "source", "size", (col("lane_offset") + col("offset")).alias("offset")
    )
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    return TokenStreams(
        docs, materialize(layout), {name: sizes[name] for name in sorted_sources}
    )


@dataclass(frozen=True)
class Mixture:
    """The block assigned to each shard slot, and the target token count of each source."""

    streams: TokenStreams
    targets: dict[str | None, float]
    slots: DataFrame
    block_length: int

    def pieces(self) -> DataFrame:
        """Return the document spans in each slot, as ``n_words`` starting at ``first_word``."""
        offset = col("offset")
        end = col("offset") + col("size")
        length = self.block_length
        block_range = sequence(floor(offset / length), floor((end - 1) / length))
        doc_blocks = self.streams.layout.filter(col("size") > 0).withColumn(
            "block", explode(block_range)
        )
        start = greatest(offset, col("block") * length)
        n_words = least(end, col("block") * length + col("n_tokens")) - start
        joined = join_groups(self.slots, doc_blocks, ["source", "block"]).filter(
            n_words > 0
        )
        return joined.withColumns({"first_word": start - offset, "n_words": n_words})

    def usage(self) -> DataFrame:
        """Return each row's doc_id, source, size, source_size, target and total words ``taken``."""
        layout = self.streams.layout
        row_key = ["source", "offset", "size"]
        sampled_counts = (
            self.pieces().groupBy(row_key).agg(F.sum("n_words").alias("taken"))
        )
        sources = pa.table(
            {
                "source": pa.array(list(self.targets), pa.string()),
                "source_size": pa.array(self.streams.sizes.values(), pa.int64()),
                "target": pa.array(self.targets.values(), pa.float64()),
            }
        )
        sources = broadcast(layout.sparkSession.createDataFrame(sources))
        doc_usage = join_groups(layout, sampled_counts, row_key, "left").fillna(
            0, "taken"
        )
        return join_groups(doc_usage, sources, ["source"]).select(
            "key.doc_id", "source", "size", "source_size", "target", "taken"
        )

    def blocks(self) -> DataFrame:
        """Return one row per output block: shard, slot, source, n_tokens, doc_ids and text."""
        spans = self._with_texts(
            self.pieces(), "shard", "slot", "source", "n_tokens", "offset"
        )
        sorted_spans = sort_array(
            collect_list(struct("offset", "document.doc_id", "text"))
        )
        return spans.groupBy("shard", "slot", "source", "n_tokens").agg(
            sorted_spans["doc_id"].alias("doc_ids"),
            array_join(sorted_spans["text"], "\n").alias("text"),
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, repeating a document each time it is sampled.

        A fully sampled document is unchanged. A partially sampled one produces a row for each
        contiguous passage, with ``n_chars`` updated to match if that column exists.
        """
        occurrence_key = ["key", "offset", "size", "epoch"]
        running_total = F.sum("n_words").over(
            Window.partitionBy(occurrence_key).orderBy("first_word")
        )
        passages = (
            self.pieces()
            .withColumn("skipped", col("first_word") + col("n_words") - running_total)
            .groupBy(*occurrence_key, "skipped")
            .agg(
                F.min("first_word").alias("first_word"),
                F.sum("n_words").alias("n_words"),
            )
        )
        document = col("document").withField("text", col("text"))
        if "n_chars" in self.streams.docs.columns:
            length = F.length("text").cast(self.streams.docs.schema["n_chars"].dataType)
            n_chars = when(col("whole"), col("document.n_chars")).otherwise(length)
            document = document.withField("n_chars", n_chars)
        return (
            self._with_texts(passages)
            .select(document.alias("document"))
            .select("document.*")
        )

    def _with_texts(self, spans: DataFrame, *keep_columns: str) -> DataFrame:
        """Add ``text`` and ``document`` to the spans' ``keep_columns``, tokenising only once."""
        is_whole = (col("n_words") == col("size")).alias("whole")
        # Each duplicate row has its own offset, so each list is bounded by its document's length.
        spans_by_doc = spans.groupBy("key", "offset").agg(
            collect_list(
                struct("first_word", "n_words", is_whole, *keep_columns)
            ).alias("pieces")
        )
        text = col("document.text")
        words = regexp_extract_all(text, lit(r"\s*\S+\s*"), 0)
        span_words = F.slice(
            "words", col("first_word").cast("int") + 1, col("n_words").cast("int")
        )
        return (
            deduplicate_documents(self.streams.docs, "source")
            .join(spans_by_doc, "key")
            .withColumn("words", when(array_contains("pieces.whole", False), words))
            .select("document", "words", inline("pieces"))
            .withColumn(
                "text", when(col("whole"), text).otherwise(array_join(span_words, ""))
            )
        )


def mix_sources(
    streams: TokenStreams,
    weights: Mapping[str | None, float],
    total_tokens: float | None = None,
    max_epochs: int = 3,
    block_length: int = 1_024,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> Mixture:
    """Allocate ``total_tokens`` (by default, the corpus size) across the sources by weight.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed. Sources without a weight are excluded. Each source meets its target to the
    nearest token and is sampled without replacement within an epoch. The result depends on the
    seeds, but not on the partitioning. If there are no tokens, the mixture is empty.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    names = list(streams.sizes)
    sizes = list(streams.sizes.values())
    targets = allocate_with_caps(
        sum(sizes) if total_tokens is None else total_tokens,
        [weights.get(name, 0) for name in names],
        [max_epochs * size for size in sizes],
    )
    rounded_targets = np.rint(targets).astype(np.int64)
    schedule = SamplingSchedule(
        np.array(sizes, np.int64), rounded_targets, block_length, shard_blocks, seed
    )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = pa.array(names, pa.string())
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slots = schedule.slots(shard)
            yield pa.record_batch({**slots, "source": sources.take(slots["source"])})

    slots = streams.docs.sparkSession.range(schedule.n_shards()).mapInArrow(
        generate_slots, _SLOTS_SCHEMA
    )
    # Materialize the slots, or Spark estimates their size from the shard count and broadcasts them.
    return Mixture(streams, dict(zip(names, targets)), materialize(slots), block_length)


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(text.split()) for text in encode_utf8(texts)], pa.int64())


def _cumulative_offset(partition_by: list[str], *order_by: Column | str) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("size").over(window), lit(0))
