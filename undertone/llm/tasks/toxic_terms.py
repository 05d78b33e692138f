"""Term feature extraction and a linear model regularized by counterfactual logit pairing."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undertone.llm.tasks.arrays import leading_bytes, mix64, sigmoid, unique_counts
from undertone.llm.tasks.words import HashIndex, ngrams, split_words, text_slices
from undertone.tasks.batches import Batches

# Word prefixes serve as stems, since a small labelled set won't cover every inflection.
STEM_BYTES = (5, 7)
# Term counts are normalized by sqrt(word count + LENGTH_PRIOR).
LENGTH_PRIOR = 20

_SENTENCE = re.compile(r"[^.!?\n]+")

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def terms(texts: pa.Array) -> SparseEntries:
    """Return the row and hash of every unigram, bigram and stem, plus per-text length norms."""
    words = split_words(texts)
    features = [ngrams(words, 1), ngrams(words, 2)]
    for size in STEM_BYTES:
        has_stem = words.lengths >= size
        stems = leading_bytes(words.octets, words.starts[has_stem], size)
        features.append((words.rows[has_stem], mix64(~stems)))
    length_norms = (
        np.bincount(words.rows, minlength=len(texts)) + LENGTH_PRIOR
    ) ** -0.5
    return *map(np.concatenate, zip(*features)), length_norms


def vectors(texts: pa.Array, vocabulary: HashIndex) -> Iterator[SparseEntries]:
    """Yield length-normalized counts of vocabulary terms in sparse ``(row, term, value)`` chunks."""
    for chunk in text_slices(texts):
        rows, hashes, length_norms = terms(texts[chunk])
        matched, term_ids = vocabulary.find(hashes)
        keys, counts = unique_counts(rows[matched] << 32 | term_ids)
        yield chunk.start + (keys >> 32), keys & (2**32 - 1), counts * length_norms[
            keys >> 32
        ]


def score(
    hashes: np.ndarray, weights: np.ndarray, intercept: float, texts: pa.Array
) -> pa.Array:
    """Return the probability that each text is toxic. The term ``hashes`` must be sorted."""
    logits = np.full(len(texts), intercept)
    for rows, term_ids, values in vectors(texts, HashIndex(hashes)):
        np.add.at(logits, rows, weights[term_ids] * values)
    return pa.array(sigmoid(logits))


def count_terms(among: np.ndarray | None, batches: Batches) -> Batches:
    """Yield partial document frequencies per term, restricted to the hashes in ``among`` if set."""
    vocabulary = None if among is None else HashIndex(among)
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            texts = batch["text"][chunk]
            hashes = unique_counts(terms(texts)[1])[0] if among is None else among
            for _, term_ids, _ in vectors(texts, vocabulary or HashIndex(hashes)):
                unique_ids, counts = unique_counts(term_ids)
                yield pa.record_batch(
                    {"term": hashes[unique_ids].view(np.int64), "texts": counts}
                )


def example_vectors(hashes: np.ndarray, batches: Batches) -> Batches:
    """Vectorize each ``example`` into ``(row, term, value)`` entries multiplied by ``scale``."""
    vocabulary = HashIndex(hashes)
    for batch in batches:
        for rows, term_ids, values in vectors(batch["text"], vocabulary):
            example_ids = batch["example"].take(rows)
            scaled = values * batch["scale"].to_numpy()[rows]
            yield pa.record_batch(
                {"row": example_ids, "term": term_ids, "value": scaled}
            )


def swap_identities(groups: Sequence[Sequence[str]], batches: Batches) -> Batches:
    """Pair each ``sentence`` containing an identity term with its ``n_swaps`` counterfactuals.

    The n-th ``swapped`` variant rotates every identity term by n positions within its group.
    """
    term_lookup = {
        term.lower(): (group, i) for group in groups for i, term in enumerate(group)
    }
    alternation = "|".join(map(re.escape, sorted(term_lookup, key=len, reverse=True)))
    identity_regex = re.compile(rf"\b({alternation})\b")

    def generate_swaps(sentence: str) -> Iterator[tuple[str, str, int]]:
        parts = identity_regex.split(sentence)
        mentions = [term_lookup[term] for term in parts[1::2]]
        shifts = range(1, max((len(group) for group, _ in mentions), default=0))
        for shift in shifts:
            parts[1::2] = [group[(i + shift) % len(group)] for group, i in mentions]
            yield sentence, "".join(parts), len(shifts)

    for batch in batches if term_lookup else ():
        lowercased = pc.utf8_lower(batch["text"])
        for text in lowercased.filter(
            pc.match_substring_regex(lowercased, alternation)
        ):
            pairs = [
                pair
                for s in _SENTENCE.findall(text.as_py())
                for pair in generate_swaps(s)
            ]
            if pairs:
                yield pa.record_batch(
                    dict(zip(("sentence", "swapped", "n_swaps"), zip(*pairs)))
                )


def fit(
    labels: np.ndarray,
    examples: SparseEntries,
    deltas: SparseEntries,
    l1_penalties: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept with accelerated projected gradient descent.

    The objective is the logistic loss on ``examples``, plus the squared logits of ``deltas``, plus
    the weights times ``l1_penalties``. A weak L2 penalty keeps the intercept finite with one class.
    """
    n_terms = len(l1_penalties)

    def matvec(
        matrix: SparseEntries, vector: np.ndarray, n_rows: int = 0
    ) -> np.ndarray:
        return np.bincount(matrix[0], matrix[2] * vector[matrix[1]], n_rows)

    def rmatvec(matrix: SparseEntries, vector: np.ndarray) -> np.ndarray:
        return np.bincount(matrix[1], matrix[2] * vector[matrix[0]], n_terms)

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = sigmoid(matvec(examples, params, len(labels)) + params[-1]) - labels
        grad = (
            rmatvec(examples, errors)
            + 2 * rmatvec(deltas, matvec(deltas, params))
            + l1_penalties
        )
        return np.append(grad, errors.sum() + 0.1 * params[-1])

    # Row sums of the Hessian's absolute values bound the curvature along each coordinate.
    row_sums = matvec(examples, np.ones(n_terms), len(labels)) + 1
    abs_deltas = (*deltas[:2], np.abs(deltas[2]))
    curvature = rmatvec(examples, row_sums) / 4 + 2 * rmatvec(
        abs_deltas, matvec(abs_deltas, np.ones(n_terms))
    )
    step_sizes = 1 / (np.append(curvature, row_sums.sum() / 4) + 0.1)

    lower_bounds = np.append(np.zeros(n_terms), -np.inf)
    params = lookahead = np.zeros(n_terms + 1)
    for iteration in range(iterations):
        params, prev = (
            np.maximum(lookahead - step_sizes * gradient(lookahead), lower_bounds),
            params,
        )
        lookahead = params + iteration / (iteration + 3) * (params - prev)
    return params[:-1], float(params[-1])
