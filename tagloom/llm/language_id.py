"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own distribution over a fixed subword vocabulary. A text's likelihood is
summed over every segmentation of its words, which avoids bias from any particular tokenizer. The
probabilities are learned by expectation maximisation (Kudo, 2018) from word counts that stay on
the executors. Text is lowercased and non-letters are ignored.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tagloom.llm.common import (
    broadcast_kernel,
    settle,
    create_small_table,
    select_doc_texts,
)
from tagloom.llm.kernels.arrays import BATCH_BYTES, row_numbers, rebatch_by_size
from tagloom.llm.kernels.lattice import Lattice, TextScorer, pretokenize
from tagloom.sources import scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# Fraction of each language's probability mass that is spread uniformly over all pieces.
SMOOTHING = 0.01
# Smoothing mass for the unknown language, which makes an unseen piece five times as likely under it.
_UNKNOWN_SHARE = 5 * SMOOTHING
_UNKNOWN_LOG_PRIOR = np.log(0.01)
_SAMPLE_STEPS = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted languages, log priors and per-language piece log probabilities."""

    lattice: Lattice
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and its posterior (``score``).

        The posterior includes an unknown language that dominates when most pieces are unseen, so
        text in a script absent from training scores near 0. Ties are broken by language name.
        Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model
        has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        unknown = np.full(
            len(self.log_probs), np.log(_UNKNOWN_SHARE / len(self.log_probs))
        )
        scorer = broadcast_kernel(
            spark, TextScorer(self.lattice, np.c_[self.log_probs, unknown])
        )
        names = np.array(self.languages)
        log_priors = np.append(self.log_priors, _UNKNOWN_LOG_PRIOR)
        target_bytes = min(BATCH_BYTES, 16 * BATCH_BYTES // len(names))

        def predict_batch(texts: pa.Array) -> pa.Array:
            log_joint = scorer.value.log_likelihoods(texts) + log_priors
            known = log_joint[:, :-1]
            posterior = np.exp(
                known.max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
            )
            has_letter = pc.match_substring_regex(texts, r"\pL")
            language = pc.if_else(
                has_letter, pa.array(names[known.argmax(axis=1)]), UNDETERMINED
            )
            score = pc.if_else(has_letter, posterior, 0.0)
            return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])

        @arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts})
            chunks = rebatch_by_size([batch], "text", target_bytes=target_bytes)
            return pa.concat_arrays([predict_batch(chunk["text"]) for chunk in chunks])

        return identify_language(coalesce(text, lit("")))

    def predict(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and the ``verdict`` fields per row, without deduplicating or shuffling."""
        prediction = self.verdict(docs.sparkSession, col("text")).alias("verdict")
        scored = select_doc_texts(docs, id_col, text_col).select("doc_id", prediction)
        return scored.select("doc_id", "verdict.*")


def _count_words(examples: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            words, offsets = pretokenize(batch["text"])
            languages = batch["lang_no"].take(row_numbers(offsets))
            pairs = pa.table({"lang_no": languages, "word": words})
            groups = pairs.group_by(["lang_no", "word"], use_threads=False)
            yield from groups.aggregate([([], "count_all")]).to_batches()

    partial_counts = examples.mapInArrow(
        count_batches, "lang_no int, word string, count_all long"
    )
    return partial_counts.groupBy("lang_no", "word").agg(
        F.sum("count_all").alias("count")
    )


def _compute_expected_counts(
    word_counts: DataFrame, lattice: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step, collecting at most one row per piece and language to the driver."""
    log_probs_bc = word_counts.sparkSession.sparkContext.broadcast(log_probs)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(log_probs_bc.value.shape)
        for batch in rebatch_by_size(batches, "word"):
            for lang_no in batch["lang_no"].unique().to_pylist():
                lang_rows = batch.filter(pc.equal(batch["lang_no"], lang_no))
                totals[:, lang_no] += lattice.value.expected_counts(
                    lang_rows["word"],
                    lang_rows["count"].to_numpy(),
                    log_probs_bc.value[:, lang_no],
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals.flat[cells]})

    partial_counts = word_counts.mapInArrow(
        accumulate_counts, "cell long, count double"
    )
    summed = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    log_probs_bc.unpersist()
    counts = np.zeros(log_probs.shape)
    counts.flat[summed["cell"].to_numpy()] = summed["count"].to_numpy()
    return counts


def fit_languages(
    docs: DataFrame,
    pieces: Iterable[str],
    docs_per_language: int | None = 5000,
    iterations: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled texts over ``pieces``, where a leading space marks a word start.

    Languages with more than ``docs_per_language`` rows are downsampled to that expected size using
    a hash of id and text; None disables sampling. Rows with a null or ``und`` language, or a null
    text, are ignored. If no rows remain, the model has no languages. Raises ``ValueError`` for more
    than ``MAX_LANGUAGES`` languages, since the model is broadcast.
    """
    spark = docs.sparkSession
    labelled = docs.select(docs[id_col], docs[text_col], docs[lang_col]).toDF(
        "id", "text", "lang"
    )
    labelled = labelled.filter((col("lang") != UNDETERMINED) & col("text").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    fractions = [
        (lang, lang_no, (docs_per_language or count) / count)
        for lang_no, (lang, count) in enumerate(doc_counts.items())
    ]
    fractions = create_small_table(
        spark, fractions, "lang string, lang_no int, share double"
    )
    is_sampled = (
        pmod(xxhash64("id", "text"), lit(_SAMPLE_STEPS)) < col("share") * _SAMPLE_STEPS
    )
    examples = (
        labelled.join(broadcast(fractions), "lang")
        .filter(is_sampled)
        .select("lang_no", "text")
    )

    lattice = Lattice(
        piece.lower().encode() for piece in pieces if piece.lstrip(" ").isalpha()
    )
    lattice_bc = broadcast_kernel(spark, lattice)
    uniform_prob = 1 / len(lattice.pieces)
    log_probs = np.full(
        (len(lattice.pieces), len(doc_counts)), np.log(uniform_prob), np.float32
    )
    with scratch.scope(spark, "languages"):
        word_counts = settle(_count_words(examples))
        for _ in range(iterations if doc_counts else 0):
            counts = _compute_expected_counts(word_counts, lattice_bc, log_probs)
            fractions = counts / np.maximum(counts.sum(axis=0), 1)
            log_probs = np.log(
                (1 - SMOOTHING) * fractions + SMOOTHING * uniform_prob
            ).astype(np.float32)
    n_docs = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        lattice, list(doc_counts), np.log(n_docs / n_docs.sum()), log_probs
    )
