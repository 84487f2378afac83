"""Near-duplicate clustering with one-permutation MinHash, LSH banding and star-graph candidates.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each bucket forms a star graph: members are compared only with its hub, so a document has at
   most one candidate per band. The hub is the member with the largest total bucket size, which in
   a cluster of edited copies is the one closest to the original.
3. Candidates are verified on their full shingle sets and merged into connected components.
4. Two members of a bucket may be similar even if neither matches the hub, so members of buckets
   that still span multiple components go through an exact prefix-filter join across components.

The result equals an all-pairs comparison within each bucket, without generating every pair. With
the default bands, two documents at the threshold share no bucket with probability about 2e-6.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    mode,
    row_number,
    struct,
)

from tagloom.llm.common import settle, select_doc_texts
from tagloom.llm.groups import MIN_HOT_ROWS, connected_components, with_group_totals
from tagloom.llm.kernels.arrays import build_list_array, row_numbers, rebatch_by_size
from tagloom.llm.kernels.minhash import (
    band_buckets,
    compute_overlap_sizes,
    probe_orders,
    shingle_sets,
    compute_signatures,
)
from tagloom.operators.skew import salted_join
from tagloom.sources import scratch


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets. ``company`` sums their sizes per document."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared = with_group_totals(members, "bucket", size=count("*")).filter(
        col("size") > 1
    )
    return shared.withColumn(
        "company", F.sum("size").over(Window.partitionBy("doc_id"))
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    hub = F.max(struct("company", "doc_id"))
    with_hubs = with_group_totals(members.drop("size"), "bucket", central=hub)
    edges = with_hubs.select(
        col("central.doc_id").alias("hub"), col("doc_id").alias("member")
    )
    return edges.filter(col("hub") != col("member")).distinct()


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_unresolved_docs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return document and component ids from buckets where star edges may have missed a match."""
    candidates = members.filter(col("size") > 2).select("doc_id", "bucket")
    aggs = {"least": F.min("component_id"), "most": F.max("component_id")}
    with_bounds = with_group_totals(
        settle(_with_components(candidates, components)), "bucket", **aggs
    )
    unresolved = with_bounds.filter(col("least") < col("most"))
    return unresolved.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate detector configured by words per shingle, Jaccard threshold and LSH bands.

    Words are delimited by ASCII whitespace, with A-Z lowercased. Shingles are identified by their
    64-bit hashes.
    """

    width: int = 5
    threshold: float = 0.75
    bands: int = 48
    rows_per_band: int = 5

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        Each connected component is identified by its smallest id, and that document is kept. A text
        shorter than ``width`` words forms one shingle, and a text without words has none. Rows with
        no words or a null id are never matched and always kept. Rows sharing an id are versions of
        one document: each gets an output row, and a match on one applies to all that have words.
        """
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and all sizes at least 1"
            )
        spark = docs.sparkSession
        texts = select_doc_texts(docs, id_col, text_col)
        sketches = settle(self._sketches(texts))
        clusters_dir = scratch.create_temp_folder(spark, "classes")
        is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        with scratch.scope(spark, "near-duplicates"):
            aggs = F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
            unique_sets = settle(
                sketches.filter(is_eligible).groupBy("set_digest").agg(*aggs)
            )
            components = self._link(settle(_find_shared_buckets(unique_sets)), texts)
            clusters = _with_components(unique_sets, components).select(
                "set_digest", "component_id"
            )
            clusters = settle(clusters, clusters_dir)
        rows = sketches.drop("buckets")
        clustered = salted_join(
            rows.filter(is_eligible), clusters, "set_digest", min_rows=MIN_HOT_ROWS
        )
        ineligible = rows.filter(~is_eligible).withColumn("component_id", col("doc_id"))
        is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        return clustered.unionByName(ineligible).select(
            "doc_id", "n_shingles", "component_id", is_canonical
        )

    def _link(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute connected components of similar documents among those that share a bucket."""
        candidates = members.select("doc_id").distinct()
        texts = settle(
            texts.join(candidates.hint("shuffle_hash"), "doc_id", "semi").distinct()
        )
        edges = settle(self._confirmed(settle(_build_star_edges(members)), texts))
        components = settle(connected_components(edges))
        postings = settle(
            self._postings(
                texts.join(_find_unresolved_docs(members, components), "doc_id")
            )
        )
        new_edges = settle(self._confirmed(settle(self._prefix_pairs(postings)), texts))
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.union(new_edges))
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        width = self.width
        n_bands = self.bands
        n_bins = self.bands * self.rows_per_band

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            probes = probe_orders(n_bins)
            for batch in rebatch_by_size(batches, "text", max_rows=2**20 // n_bins):
                shingles, offsets = shingle_sets(batch["text"], width)
                buckets = band_buckets(
                    compute_signatures(shingles, offsets, probes), n_bands
                )
                doc_shingles = np.split(shingles, offsets[1:-1])
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "set_digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in doc_shingles
                    ],
                    "buckets": build_list_array(
                        buckets.ravel(), np.arange(len(offsets)) * n_bands
                    ),
                }
                yield pa.record_batch(columns)

        schema = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
        return texts.mapInArrow(compute_sketches, schema)

    def _confirmed(self, edges: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the edges whose exact Jaccard similarity meets the threshold."""
        width, (numer, denom) = self.width, self._threshold_ratio

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "hub_text", "member_text"):
                n_shared, n_union = compute_overlap_sizes(
                    batch["hub_text"], batch["member_text"], width
                )
                yield batch.select(["hub", "member"]).filter(
                    denom * n_shared >= numer * n_union
                )

        with_hubs = salted_join(
            edges, texts.toDF("hub", "hub_text"), "hub", min_rows=MIN_HOT_ROWS
        )
        pairs = with_hubs.join(texts.toDF("member", "member_text"), "member")
        return pairs.mapInArrow(verify_pairs, "hub long, member long")

    def _postings(self, texts: DataFrame) -> DataFrame:
        """Return one row per distinct shingle of each text."""
        width = self.width

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "text"):
                shingles, offsets = shingle_sets(batch["text"], width)
                docs = batch.select(["doc_id", "component_id"])
                docs = docs.append_column("size", pa.array(np.diff(offsets)))
                postings = docs.take(row_numbers(offsets))
                yield postings.append_column(
                    "shingle", pa.array(shingles.view(np.int64))
                )

        return texts.mapInArrow(
            explode_shingles, "doc_id long, component_id long, size long, shingle long"
        )

    def _prefix_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs that could still meet the threshold.

        Shingles are sorted by ascending frequency, excluding those found in only one component.
        Starting at two documents' first common shingle, their overlap is bounded by the smaller of
        their remaining shingle counts (``left``). A shingle's largest component is never
        self-joined, so the cost of a large duplicate cluster is linear in its size.
        """
        with_stats = with_group_totals(
            postings,
            "shingle",
            frequency=count("*"),
            least=F.min("component_id"),
            most=F.max("component_id"),
        )
        window = Window.partitionBy("doc_id").orderBy(desc("frequency"), "shingle")
        numer, denom = self._threshold_ratio
        prefixes = settle(
            with_stats.filter(col("least") < col("most"))
            .select(
                *postings.columns, row_number().over(window).cast("long").alias("left")
            )
            .filter(denom * col("left") >= numer * col("size"))
        )
        aggs = {
            "smallest": F.min("size"),
            "largest": mode("component_id", deterministic=True),
        }
        prefixes = with_group_totals(prefixes, "shingle", **aggs)
        prefixes = settle(prefixes.filter(self._suffices(col("left"), col("smallest"))))
        minority_postings = prefixes.filter(col("component_id") != col("largest"))
        minority_postings = minority_postings.select(
            "shingle", struct("*").alias("stray")
        )
        return (
            salted_join(prefixes, minority_postings, "shingle", min_rows=MIN_HOT_ROWS)
            .filter(col("component_id") != col("stray.component_id"))
            .filter(self._suffices(least("left", "stray.left"), col("stray.size")))
            .select(
                least("doc_id", "stray.doc_id").alias("hub"),
                greatest("doc_id", "stray.doc_id").alias("member"),
            )
            .distinct()
        )

    def _suffices(self, n_shared: Column, other_size: Column) -> Column:
        """Check if the overlap meets the Jaccard threshold for sets of ``size`` and ``other_size``."""
        numer, denom = self._threshold_ratio
        return denom * n_shared >= numer * (col("size") + other_size - n_shared)

    @property
    def _threshold_ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
