import json
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    make_dirty_table,
)
from undertone.llm import queries
from undertone.llm.tasks import tokens
from undertone.llm.token_store import StorageLayout, supports_word_cache, write_tokens

TOKENIZER_EDGE_CASES = [
    *["It's 1,5.", ".a,b", "z", "a<|endoftext|>b", "\x01 a\x01", "a\x1cb\xa0c"],
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
]


def encode(tokenizer_path, texts):
    encoded = Tokenizer.from_file(tokenizer_path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [[*encoding.ids, 2] for encoding in encoded]


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def worker_state(word_file):
    return {"tokenizer": Tokenizer.from_file(word_file)}


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_tokens_of_edge_case_and_long_texts_round_trip_in_order(
    spark, many_partitions, tokenizer_dir, tmp_path, name, by_word
):
    tokenizer_path = f"{tokenizer_dir}/{name}.json"
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, prose(1, 3000), "q" * 5000]
    assert (
        supports_word_cache(json.loads(Path(tokenizer_path).read_text("utf-8")))
        == by_word
    )
    store = write_tokens(
        make_dirty_table(documents(spark, texts)),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
    )
    doc_ids = sorted([*range(len(texts)), *range(0, len(texts), 3)])
    token_ids = encode(tokenizer_path, [texts[n] for n in doc_ids])
    offsets = np.cumsum([0, *map(len, token_ids)])
    expected = list(zip(doc_ids, offsets, map(len, token_ids), token_ids))
    assert store.documents().orderBy("start").collect() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.text(max_size=3) | st.sampled_from([*TOKENIZER_EDGE_CASES, " ", "\n"])
        ).map("".join)
    )
)
def test_cached_word_encoding_matches_full_text_encoding(worker_state, texts):
    expected = worker_state["tokenizer"].encode_batch(texts, add_special_tokens=False)
    actual = tokens.encode_by_word(worker_state, pa.array(texts, pa.string()))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("dictionary", [True, False])
def test_parquet_layout_supports_selective_reads(
    spark, word_file, tmp_path, dictionary
):
    texts = [prose(n) for n in range(600)]
    layout = StorageLayout(row_group_bytes=20_000, page_rows=10, dictionary=dictionary)
    store = write_tokens(documents(spark, texts), str(tmp_path), word_file, 2, layout)
    (metadata,) = map(pq.read_metadata, tmp_path.glob("tokens/*.parquet"))
    doc_id_col, ids_col = (metadata.row_group(0).column(n) for n in (0, 4))
    assert metadata.num_row_groups > 2
    assert "DELTA_BINARY_PACKED" in doc_id_col.encodings
    assert (
        "RLE_DICTIONARY" if dictionary else "DELTA_BINARY_PACKED"
    ) in ids_col.encodings
    assert doc_id_col.has_column_index and ids_col.has_offset_index

    token_ids = sum(encode(word_file, texts), [])
    for start, stop in [
        (0, 1),
        (5000, 6000),
        (len(token_ids) - 5, len(token_ids) + 5),
        (7, 7),
    ]:
        chunks = store.token_range(start, stop).orderBy("start").collect()
        assert sum((chunk.ids for chunk in chunks), []) == token_ids[start:stop]


def test_token_output_job_on_full_corpus(spark, corpus_dir, word_file):
    input_pdf = pd.read_parquet(f"{corpus_dir}/documents.parquet").sort_values("doc_id")
    token_ids = encode(word_file, input_pdf.text)
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        input_pdf.doc_id,
        np.cumsum([0, *map(len, token_ids)]),
        map(len, token_ids),
        checksums,
    )
    assert collect_by_id(queries.token_output(spark, corpus_dir)) == {
        row[0]: row for row in expected
    }


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, word_file, tmp_path):
    assert (
        write_tokens(documents(spark, []), str(tmp_path), word_file, 2)
        .documents()
        .isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, ["new"]), str(tmp_path), word_file, 2)
