"""Term counting and weighting for a partition's posts, using shared term lookup tables."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undertone.tasks.batches import Batches, to_list_array, split_by_corpus
from undertone.tasks.files import read_shared_table


def count_terms(vocabulary_uri: str, no_terms: pa.Table, batches: Batches) -> Batches:
    """Replace ``_tokens`` with ``vector_size``, ``term_ids``, ``counts`` and TF-IDF ``weights``.

    The vocabulary has columns ``corpus``, ``term``, ``term_id`` and ``idf``. Corpora missing from
    it fall back to the empty table ``no_terms``.
    """
    for posts, terms in _pair_batches_with_terms(
        batches, vocabulary_uri, no_terms, order="term_id"
    ):
        tokens = posts["_tokens"]
        term_idx = _find_term_indices(tokens.flatten(), terms["term"])
        flat_idx = pc.list_parent_indices(tokens).to_numpy() * len(terms) + term_idx
        flat_idx, counts = np.unique(flat_idx[term_idx >= 0], return_counts=True)
        post_idx, term_idx = np.divmod(flat_idx, len(terms))
        lengths = np.bincount(post_idx, minlength=len(posts))
        yield (
            posts.drop_columns("_tokens")
            .append_column(
                "vector_size", pa.array(np.full(len(posts), len(terms), np.int32))
            )
            .append_column(
                "term_ids",
                to_list_array(terms["term_id"].to_numpy()[term_idx], lengths),
            )
            .append_column("counts", to_list_array(counts.astype(np.int32), lengths))
            .append_column(
                "weights",
                to_list_array(counts * terms["idf"].to_numpy()[term_idx], lengths),
            )
        )


def sum_weights(weights_uri: str, no_terms: pa.Table, batches: Batches) -> Batches:
    """Replace ``terms`` and ``amounts`` with their dot product against each weight column.

    The table has ``corpus``, ``term`` and weight columns. Missing corpora use ``no_terms``.
    """
    for posts, model in _pair_batches_with_terms(batches, weights_uri, no_terms):
        term_idx = _find_term_indices(posts["terms"].flatten(), model["term"])
        in_vocab = term_idx >= 0
        post_idx = pc.list_parent_indices(posts["terms"]).to_numpy()[in_vocab]
        values = posts["amounts"].flatten().to_numpy()[in_vocab]
        scored = posts.drop_columns(["terms", "amounts"])
        for name in model.drop_columns(["corpus", "term"]).column_names:
            sums = np.bincount(
                post_idx,
                model[name].to_numpy()[term_idx[in_vocab]] * values,
                len(posts),
            )
            scored = scored.append_column(name, pa.array(sums, pa.float64()))
        yield scored


def _pair_batches_with_terms(
    batches: Batches, table_uri: str, no_terms: pa.Table, order: str | None = None
) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Yield each corpus's posts and terms. Terms load lazily, so empty partitions skip the read."""
    terms_by_corpus = None
    for corpus, posts in split_by_corpus(batches):
        if terms_by_corpus is None:
            terms_by_corpus = dict(_read_terms(table_uri, order))
        yield posts, terms_by_corpus.get(corpus, no_terms)


def _read_terms(table_uri: str, order: str | None) -> Iterator[tuple[str, pa.Table]]:
    batches_by_corpus = defaultdict(list)
    for corpus, terms in split_by_corpus(read_shared_table(table_uri)):
        batches_by_corpus[corpus].append(terms)
    for corpus in list(batches_by_corpus):
        table = pa.Table.from_batches(batches_by_corpus.pop(corpus))
        yield corpus, (table.sort_by(order) if order else table).combine_chunks()


def _find_term_indices(tokens: pa.Array, terms: pa.ChunkedArray) -> np.ndarray:
    """Return each token's index in ``terms``, or -1 if it is out of vocabulary.

    Arrow builds a hash table on every call, so hash the smaller side: the batch's distinct tokens.
    """
    encoded = tokens.dictionary_encode()
    term_to_code = pc.index_in(terms, value_set=encoded.dictionary)
    code_to_term = np.full(len(encoded.dictionary), -1)
    code_to_term[term_to_code.drop_null().to_numpy()] = np.flatnonzero(
        term_to_code.is_valid()
    )
    return code_to_term[encoded.indices.to_numpy()]
