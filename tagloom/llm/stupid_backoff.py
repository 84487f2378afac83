"""Stupid Backoff language model scoring (Brants et al., 2007), implemented with joins.

A word's score is its n-gram count divided by the count of that n-gram's context. An unseen n-gram
backs off to ``alpha`` times the score for a context one word shorter. The model consists of one
hash-partitioned count table per order, so it can be as large as the corpus.

Documents are processed in chunks of a few megabytes. N-gram counts are pre-aggregated per chunk,
so even the most frequent n-gram shuffles only one entry per chunk, which avoids partition skew.
The entries for each partition are shuffled as one compressed sorted run, at about six bytes per
entry. The runs are joined to their partition of the count table, the resulting counts are joined
back to the chunk, and the scores are summed per document.

A very large table has more partitions than a chunk has n-grams. To keep runs long in that case,
the shuffle uses two or three stages: runs from many chunks are merged by hash range and split into
finer ranges. Lookup results are propagated back through the same stages.

Words are sequences of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
N-grams are identified by 64-bit hashes and never cross document boundaries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from tagloom.llm.common import settle, select_doc_texts
from tagloom.llm.kernels.arrays import build_list_array, rebatch_by_size
from tagloom.llm.kernels.ngrams import (
    split_into_runs,
    gather_counts,
    look_up_counts,
    merge_runs,
    pack_chunk,
    score_chunk,
    unpack_chunk,
)
from tagloom.session import get_shuffle_partitions

_RUNS_SCHEMA = "source long, shard long, keys binary, counts binary"
_LOOKUP_SCHEMA = "source long, shard long, found binary"


class _ShuffleStage(NamedTuple):
    """A shuffle stage with ``2**shard_bits`` hash ranges, each split across one or more nodes."""

    shard_bits: int
    nodes_per_shard: int


def _materialize_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Pack documents into chunks and materialize them so all later steps see the same chunks."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", target_bytes=chunk_bytes):
            doc_ids = build_list_array(batch["doc_id"], np.array([0, len(batch)]))
            yield pa.record_batch({"doc_ids": doc_ids, **pack_chunk(batch["text"])})

    schema = "doc_ids array<long>, n_words long, lengths binary, vocabulary binary, words binary"
    chunks = texts.mapInArrow(pack_batches, schema)
    return settle(chunks.withColumn("chunk", monotonically_increasing_id()))


def _explode_ngrams(chunks: DataFrame, n: int, shard_bits: int) -> DataFrame:
    """Return each chunk's distinct n-grams and their counts as one sorted run per shard."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, chunk_id in enumerate(batch["chunk"].to_pylist()):
                histogram = np.unique(
                    unpack_chunk(batch, row_idx).ngrams(n)[0], return_counts=True
                )
                yield from split_into_runs(
                    chunk_id, *histogram, shard_bits
                ).to_batches()

    return chunks.drop("doc_ids").mapInArrow(count_ngrams, _RUNS_SCHEMA)


def _merged(runs: DataFrame, shard_bits: int, min_count: int = 1) -> DataFrame:
    """Merge each node's runs, drop keys with a total below ``min_count``, and split by shard."""

    def merge_node_runs(node_runs: pa.Table) -> pa.Table:
        keys, counts = merge_runs(node_runs)
        mask = counts >= min_count
        return split_into_runs(
            node_runs["node"][0].as_py(), keys[mask], counts[mask], shard_bits
        )

    return runs.groupBy("node").applyInArrow(merge_node_runs, _RUNS_SCHEMA)


def _route_runs(
    chunks: DataFrame, n: int, stages: Sequence[_ShuffleStage]
) -> list[DataFrame]:
    """Shuffle the chunks' n-grams and return each stage's runs, partitioned by node."""
    stage_runs = []
    for shard_bits, n_nodes in stages:
        runs = (
            _merged(stage_runs[-1], shard_bits)
            if stage_runs
            else _explode_ngrams(chunks, n, shard_bits)
        )
        node = col("shard") * n_nodes + pmod(xxhash64("source"), lit(n_nodes))
        stage_runs.append(runs.withColumn("node", node).repartition("node"))
    return stage_runs


def _join_counts(
    runs: DataFrame, count_table: DataFrame, nodes_per_shard: int
) -> DataFrame:
    """Look up each run's n-grams in the count table and return only the counts, in key order."""
    first_node = col("shard") * nodes_per_shard
    nodes = explode(sequence(first_node, first_node + nodes_per_shard - 1))
    cogrouped = runs.groupBy("node").cogroup(
        count_table.withColumn("node", nodes).groupBy("node")
    )
    return cogrouped.applyInArrow(
        lambda node_runs, table: look_up_counts(node_runs, *merge_runs(table)),
        _LOOKUP_SCHEMA,
    )


def _propagate_counts_back(found: DataFrame, runs: DataFrame) -> DataFrame:
    """Map the lookup results for merged runs back to the previous stage's input runs."""

    def propagate(node_runs: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return look_up_counts(
            node_runs, merge_runs(node_runs)[0], gather_counts(lookup_results)
        )

    return (
        runs.groupBy("node")
        .cogroup(found.groupBy("source"))
        .applyInArrow(propagate, _LOOKUP_SCHEMA)
    )


def _count_words(chunks: DataFrame) -> int:
    return chunks.agg(F.sum("n_words")).first()[0] or 0


@dataclass(frozen=True)
class NgramCounts:
    """Materialized count tables for a corpus, from unigrams up, each with one run per shard."""

    tables: list[DataFrame]
    shard_bits: int
    n_words: int

    def rows(self, n: int) -> DataFrame:
        """Return one row per n-gram of order ``n``, with ``shard``, ``key`` and ``count``."""

        def unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                keys, counts = (array.view(np.int64) for array in merge_runs(run))
                shards = pa.repeat(run["shard"][0], len(keys))
                yield pa.record_batch({"shard": shards, "key": keys, "count": counts})

        return self.tables[n - 1].mapInArrow(
            unpack_runs, "shard long, key long, count long"
        )


@dataclass(frozen=True)
class StupidBackoff:
    """A Stupid Backoff model with maximum n-gram length ``order`` and backoff factor ``alpha``.

    The other settings do not affect scores. A task's memory use is about 25 times ``chunk_bytes``,
    or 50 bytes times ``words_per_node``. Each shuffle stage splits a hash range into at most
    ``2**bits_per_hop`` subranges.
    """

    order: int = 3
    alpha: float = 0.4
    chunk_bytes: int = 2**23
    words_per_node: int = 2**21
    bits_per_hop: int = 9

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.alpha <= 1:
            raise ValueError(
                "order must be at least 1, and alpha above 0 and at most 1"
            )

    def count(
        self, corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> NgramCounts:
        """Count all n-grams in a corpus, for use in scoring other datasets."""
        chunks = _materialize_chunks(
            select_doc_texts(corpus, id_col, text_col), self.chunk_bytes
        )
        n_words = _count_words(chunks)
        bits = self._shard_bits(chunks, n_words)
        runs_by_order = (
            _route_runs(chunks, n, self._hops(bits, n_words))
            for n in range(1, self.order + 1)
        )
        return NgramCounts(
            [settle(_merged(runs[-1], bits)) for runs in runs_by_order], bits, n_words
        )

    def score(
        self,
        docs: DataFrame,
        counts: NgramCounts | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Score each document against ``counts``, or leave-one-out if no counts are given.

        Leave-one-out scoring subtracts a document's own n-grams from the counts, since it would
        otherwise never back off. Its duplicates, including identical rows, count as other
        documents. An out-of-vocabulary word backs off once more, to ``1 / (corpus words + 1)``.

        Returns ``doc_id``, ``n_words``, ``log10_score`` (summed over words), ``words_by_order``
        (index n counts the words whose longest matching n-gram has order n) and ``perplexity``.
        A text with no words has a score of 0 and a null perplexity. All rows are scored, including
        those with a null id.
        """
        if counts and len(counts.tables) < self.order:
            raise ValueError(f"the counts only reach order {len(counts.tables)}")
        chunks = _materialize_chunks(
            select_doc_texts(docs, id_col, text_col), self.chunk_bytes
        )
        n_words = _count_words(chunks)
        bits = counts.shard_bits if counts else self._shard_bits(chunks, n_words)
        stages = self._hops(bits, n_words)

        def look_up_ngrams(n: int) -> DataFrame:
            *upstream_runs, runs = _route_runs(chunks, n, stages)
            # Singleton n-grams occur in no other document, so leave-one-out can safely prune them.
            count_table = (
                counts.tables[n - 1] if counts else _merged(runs, bits, min_count=2)
            )
            joined = _join_counts(runs, count_table, stages[-1].nodes_per_shard)
            return settle(
                reduce(_propagate_counts_back, reversed(upstream_runs), joined)
            ).withColumn("n", lit(n))

        lookups = reduce(DataFrame.union, map(look_up_ngrams, range(1, self.order + 1)))
        doc_scores = self._sums(
            chunks, lookups, counts.n_words if counts else n_words, not counts
        )
        mean_log_score = try_divide("log10_score", "n_words")
        return doc_scores.withColumn("perplexity", F.pow(10.0, -mean_log_score))

    def _shard_bits(self, chunks: DataFrame, n_words: int) -> int:
        n_shards = max(
            2,
            n_words / self.words_per_node,
            get_shuffle_partitions(chunks.sparkSession),
        )
        return math.ceil(math.log2(n_shards))

    def _hops(self, shard_bits: int, n_words: int) -> list[_ShuffleStage]:
        n_stages = math.ceil(shard_bits / self.bits_per_hop)
        n_nodes = n_words / self.words_per_node
        stage_bits = (
            math.ceil(shard_bits * stage / n_stages) for stage in range(1, n_stages + 1)
        )
        return [
            _ShuffleStage(bits, max(1, math.ceil(n_nodes / 2**bits)))
            for bits in stage_bits
        ]

    def _sums(
        self, chunks: DataFrame, counts: DataFrame, n_words: int, leave_one_out: bool
    ) -> DataFrame:
        order, alpha = self.order, self.alpha

        def score_documents(chunk_row: pa.Table, runs: pa.Table) -> pa.Table:
            chunk = unpack_chunk(chunk_row, 0)
            ngram_counts = [
                gather_counts(runs.filter(pc.equal(runs["n"], n)))
                for n in range(1, order + 1)
            ]
            scores, words_by_order = score_chunk(
                chunk, ngram_counts, n_words, alpha, leave_one_out
            )
            list_offsets = np.arange(0, words_by_order.size + 1, order + 1)
            columns = {
                "doc_id": pc.list_flatten(chunk_row["doc_ids"]),
                "n_words": np.diff(chunk.offsets),
                "log10_score": scores,
                "words_by_order": build_list_array(
                    words_by_order.ravel(), list_offsets
                ),
            }
            return pa.table(columns)

        schema = (
            "doc_id long, n_words long, log10_score double, words_by_order array<long>"
        )
        cogrouped = chunks.groupBy("chunk").cogroup(counts.groupBy("source"))
        return cogrouped.applyInArrow(score_documents, schema)
