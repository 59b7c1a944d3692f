"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a static tree of byte contexts, built once at training time. A text is assigned the language whose
tree encodes it in the fewest bits. Escape probabilities use Moffat's method C, with full exclusion.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.llm.documents import unnest_rows
from chainsieve.llm.texts import Texts, iter_chunks, map_texts, utf8
from chainsieve.operators.joins import lookup_join
from chainsieve.sources.scratch import short_lived_tables, materialize

UNDETERMINED = "und"

# An n-gram packs a byte and its context into one integer, with the last symbol in the lowest bits. A symbol is the
# byte value plus one; zero is reserved for padding before the start of a text.
_SYMBOL_BITS = 9
_MAX_ORDER = 6

# Limit the model size, since it is collected to the driver and sent to every task.
MAX_NGRAMS = 5_000_000

_BLOCK_BYTES = 2**20
_CODE_LENGTH_CACHE_SIZE = 2**22


def _ngram_suffixes(ngrams: np.ndarray, num_symbols: int) -> np.ndarray:
    return ngrams & ((1 << _SYMBOL_BITS * num_symbols) - 1)


def _iter_ngram_blocks(
    texts: Texts, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block, yield the n-gram ending at each byte and the text offsets relative to the block."""
    symbols = np.concatenate([np.zeros(order, np.int16), texts.data + np.int16(1)])
    for start in range(0, len(texts.data), _BLOCK_BYTES):
        size = min(_BLOCK_BYTES, len(texts.data) - start)
        ngrams = np.zeros(size, np.int64)
        for step in range(order + 1):
            ngrams <<= _SYMBOL_BITS
            ngrams |= symbols[start + step : start + step + size]
        for depth in range(order):
            boundary_idx = texts.offsets + (depth - start)
            boundary_idx = boundary_idx[(boundary_idx >= 0) & (boundary_idx < size)]
            ngrams[boundary_idx] = _ngram_suffixes(ngrams[boundary_idx], depth + 1)
        yield ngrams, np.clip(texts.offsets - start, 0, size)


def _lookup_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys


@dataclass(frozen=True)
class _ContextLevel:
    """Code lengths in bits of the observed bytes and the escapes, for all contexts of one length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            suffixes, suffix_idx = np.unique(
                _ngram_suffixes(ngrams, depth + 1), return_inverse=True
            )
            contexts, context_idx, num_successors = np.unique(
                suffixes >> _SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            occurrences = np.bincount(suffix_idx, counts)
            totals = np.bincount(context_idx, occurrences) + num_successors
            # Full exclusion: an escape rules out the bytes seen in this context, so renormalise the lower orders.
            excluded_mass = np.bincount(
                context_idx, np.exp2(-self.code_lengths(suffixes))
            )
            escape_weights = (
                num_successors
                / totals
                / np.where(num_successors < 256, 1 - excluded_mass, 1)
            )
            self._levels.append(
                _ContextLevel(
                    suffixes,
                    -np.log2(occurrences / totals[context_idx]),
                    contexts,
                    -np.log2(escape_weights),
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes to shorter contexts."""
        bits = np.full(len(ngrams), 8.0)
        for depth, level in enumerate(self._levels):
            suffixes = _ngram_suffixes(ngrams, depth + 1)
            ngram_idx, ngram_found = _lookup_keys(level.grams, suffixes)
            context_idx, context_found = _lookup_keys(
                level.contexts, suffixes >> _SYMBOL_BITS
            )
            bits = np.where(
                ngram_found,
                level.gram_bits[ngram_idx],
                bits + context_found * level.escape_bits[context_idx],
            )
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, chunks: Iterator[Texts]) -> Iterator[np.ndarray]:
        """Yield a matrix of total code lengths in bits for each chunk: one row per text, one column per language."""
        empty_cache = np.empty(0, np.int64), np.empty((len(self.trees), 0))
        cached_ngrams, cached_bits = empty_cache
        for texts in chunks:
            totals = np.zeros((len(texts), len(self.trees)))
            for ngrams, offsets in _iter_ngram_blocks(texts, self.order):
                if cached_bits.size > _CODE_LENGTH_CACHE_SIZE:
                    cached_ngrams, cached_bits = empty_cache
                encoded = pa.array(
                    np.concatenate([cached_ngrams, ngrams])
                ).dictionary_encode()
                indices, new_ngrams = (
                    encoded.indices.to_numpy()[len(cached_ngrams) :],
                    encoded.dictionary.to_numpy()[len(cached_ngrams) :],
                )
                cached_ngrams = np.concatenate([cached_ngrams, new_ngrams])
                cached_bits = np.hstack(
                    [
                        cached_bits,
                        [tree.code_lengths(new_ngrams) for tree in self.trees.values()],
                    ]
                )
                text_idx = np.flatnonzero(np.diff(offsets))
                for language_idx, bits in enumerate(cached_bits):
                    totals[text_idx, language_idx] += np.add.reduceat(
                        bits.take(indices), offsets[text_idx]
                    )
            yield totals


def _sample_per_language(
    docs: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts per language in hash order, until either limit is reached."""
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", utf8("text").alias("text")
    )
    hashed = lookup_join(
        labelled, materialize(labelled.groupBy("lang").count()), ["lang"]
    ).select(
        "lang", "text", "count", (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    candidates = hashed.where(
        (F.col("draw") * F.col("count") <= max_documents) & (F.length("text") > 0)
    ).distinct()
    window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bytes_before = F.sum(F.length("text")).over(window) - F.length("text")
    within_limits = (F.row_number().over(window) <= max_documents) & (
        bytes_before < max_bytes
    )
    return (
        candidates.withColumn("fits", within_limits)
        .where("fits")
        .select("lang", "text")
    )


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_documents: int = 2000,
    sample_bytes: int = 2**23,
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes, ignoring rows where ``text`` or ``lang`` is null.

    Each language is trained on at most ``sample_documents`` distinct, untruncated texts. Sampling stops after the
    text that reaches ``sample_bytes``. The sample does not depend on the order or partitioning of the rows.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for _, texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for block, _ in _iter_ngram_blocks(texts, order):
                        ngrams, counts = np.unique(block, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(language, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

    with short_lived_tables(docs.sparkSession):
        sample = _sample_per_language(docs, sample_documents, sample_bytes)
        partial_counts = sample.mapInArrow(
            count_ngrams, "lang string, gram long, n long"
        )
        ngram_counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        if ngram_counts.rows > MAX_NGRAMS:
            raise ValueError(
                f"{ngram_counts.rows} grams are too many for one model; lower the order or the sample"
            )
        table = ngram_counts.df.toArrow()
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        language_counts = table.filter(pc.equal(table["lang"], language))
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def _has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a ``row`` struct, with the three output columns of `identify_languages`."""

    def compute_code_lengths(chunks: Iterator[Texts]) -> Iterator[pa.Array]:
        for bits in model.code_lengths(chunks):
            yield pa.ListArray.from_arrays(
                np.arange(len(bits) + 1) * bits.shape[1], bits.ravel()
            )

    bits = (
        map_texts(utf8("text"), compute_code_lengths, "array<double>")
        if model.trees
        else F.lit(None).cast("array<double>")
    )
    scored = docs.select(F.struct("*").alias("row"), bits.alias("bits"))
    scored = scored.withColumn(
        "fewest", F.when(_has_letter("row.text"), F.array_min("bits"))
    )
    languages = F.lit(list(model.trees)).cast("array<string>")
    min_bits = F.col("fewest")
    best_language = F.get(
        languages, (F.array_position("bits", min_bits) - 1).cast("int")
    )
    total_odds = F.aggregate(
        "bits", F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
    )
    return scored.select(
        "row",
        F.coalesce(best_language, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(1 / total_odds, F.lit(0.0)).alias("score"),
        F.try_divide(min_bits, F.octet_length("row.text")).alias("bits_per_byte"),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, based only on its full ``text``.

    The score is the predicted language's posterior probability under a uniform prior. Ties are broken
    alphabetically. If the text is null or has no letters, or the model has no languages, the prediction is ``und``
    with score 0 and null ``bits_per_byte``. Existing columns with these names are overwritten.
    """
    return unnest_rows(
        _predict_languages(docs, model),
        **{name: F.col(name) for name in ("lang_pred", "score", "bits_per_byte")},
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, max_bits_per_byte: float = 8.0
) -> DataFrame:
    """Keep rows written in one of the model's languages, filling null ``lang`` values with the prediction.

    Drops texts with no letters and, by default, texts that no language's model can compress. If the model has no
    languages, only the letter check is applied.
    """
    if not model.trees:
        return docs.where(_has_letter("text"))
    accepted = _predict_languages(docs, model).where(
        F.col("bits_per_byte") < max_bits_per_byte
    )
    return unnest_rows(
        accepted.withColumn(
            "row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
        )
    )
