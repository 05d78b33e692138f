from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    make_dirty_table,
)
from undertone.llm import queries
from undertone.llm.sentence_dedup import remove_repeated_sentences
from undertone.llm.text import split_sentences


def brute_force_dedup(sentence_lists):
    """Yield each text with previously seen sentence spans removed, in one sequential pass."""
    seen = set()
    for sentences in sentence_lists:
        normalized, removed = [
            sentence.lower().strip(" \t\n\v\f\r") for sentence in sentences
        ], set()
        for length in (1, 2, 3, 4):
            for start in range(len(sentences) - length + 1):
                span = tuple(normalized[start : start + length])
                if length == 4 or len(" ".join(span).encode().split()) >= 30:
                    removed.update(range(start, start + length) if span in seen else ())
                    seen.add(span)
        yield "".join(
            sentence for n, sentence in enumerate(sentences) if n not in removed
        )


def test_splits_sentences_losslessly_on_punctuation_and_newlines(spark):
    expected = [
        ["  One. ", "Version 2.0 is out?!  ", "“Yes.” ", "a line\r\n\n", "last"],
        ["\n", "語。", "文！", "... ", "x.y..z."],
        ["a." * 100_000],
        ["." * 100_000 + "x"],
        [],
    ]
    actual_df = (
        documents(spark, map("".join, expected))
        .orderBy("doc_id")
        .select(split_sentences("text"))
    )
    assert [sentences for (sentences,) in actual_df.collect()] == expected


def test_keeps_only_first_occurrence_of_each_span_in_dirty_input(spark):
    passage = prose("p", 5)
    short_passage = prose("q", 3)
    long_sentence = prose("r", 1, 60)
    long_text = prose(0, 5000)
    uppercase_passage = passage.upper().replace(". ", ".  ")
    cases = [
        (f"{prose(1)} {passage}\n{short_passage}\n{long_sentence}", None),
        (f"{prose(2)}\n{uppercase_passage}\n{prose(3)}", f"{prose(2)}\n{prose(3)}"),
        (f"{prose(4)} {short_passage} {prose(5)}", None),
        (f"{prose(6)} {long_sentence}", f"{prose(6)} "),
        (f"{prose(7, 4)} Between. {prose(7, 4)}", f"{prose(7, 4)} Between. "),
        (long_text, None),
        (long_text, ""),
        *((text, None) for text in EDGE_CASE_TEXTS * 2),
    ]
    result = collect_by_id(
        remove_repeated_sentences(
            make_dirty_table(documents(spark, [c[0] for c in cases]))
        )
    )
    expected = [(text or "") if deduped is None else deduped for text, deduped in cases]
    assert {n: row.text for n, row in result.items()} == dict(enumerate(expected))
    assert result[1][1:4] == (21, 5, [(8, 13)])


def test_high_frequency_span_is_kept_once(spark, many_partitions):
    texts = [f"{prose(n, 1)} {prose('hot', 4)}" for n in range(500)]
    result = collect_by_id(remove_repeated_sentences(documents(spark, texts)))
    assert [result[n].n_removed for n in range(500)] == [0] + [4] * 499


def test_sentence_span_dedup_job_on_full_corpus(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    doc_ids, sentence_lists = zip(
        *sorted(docs.select("doc_id", split_sentences("text")).collect())
    )
    result = collect_by_id(queries.sentence_span_dedup(spark, corpus_dir))
    assert {n: row.text for n, row in result.items()} == dict(
        zip(doc_ids, brute_force_dedup(sentence_lists))
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_sentences(documents(spark, [])).collect() == []
