import random
from itertools import cycle

import pandas as pd
import pytest

from tests.llm.support import make_dirty_table
from undertone.llm import queries
from undertone.llm.mixing import mix_sources, assign_cyclic_weights
from undertone.sources.storage import stage

BLOCK_WORDS = 16


def table(spark, rows):
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    return stage(
        spark.createDataFrame(indexed_rows, "doc_id long, text string, source string")
    )


def water_filling_targets(sizes, weights, budget, epochs=3):
    """Allocate the budget by weight, redistributing any excess over each source's epoch cap."""
    capped = {}
    while uncapped := {s: w for s, w in weights.items() if s not in capped}:
        remaining_budget = budget - sum(capped.values())
        targets = {
            s: remaining_budget * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        if not (
            newly_capped := {
                s: epochs * sizes[s] for s in uncapped if targets[s] > epochs * sizes[s]
            }
        ):
            return capped | targets
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(1)
    rows = [
        ("w " * rng.randrange(60), rng.choice(["b", "b", "é", None]))
        for _ in range(300)
    ]
    rows += [
        ("w " * 20_000, "b"),
        ("w\vw\xa0w", ""),
        ("w " * 900, "B"),
        (None, "void"),
        ("", "b"),
    ]
    return table(spark, rows)


@pytest.fixture(scope="module")
def mix(uneven):
    return mix_sources(
        make_dirty_table(uneven),
        assign_cyclic_weights(uneven, (5, 2, 1)),
        block_words=BLOCK_WORDS,
    )


def test_sampled_word_counts_match_capped_targets(mix):
    usage = mix.usage().fillna("null", "source").toPandas()
    source_stats = usage.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    weights = dict(zip(["", "B", "b", "void", "é", "null"], [5, 2, 1] * 2))
    expected = water_filling_targets(source_stats["size"], weights, usage["size"].sum())
    assert sorted(usage.doc_id) == list(range(305))
    assert source_stats.target.to_dict() == pytest.approx(expected)
    assert (source_stats.taken - source_stats.target).abs().max() <= 0.5
    assert (usage.taken <= 3 * usage["size"]).all() and source_stats.taken[""] == 6


def test_schedule_has_fixed_size_blocks_and_preserves_proportions_in_every_prefix(mix):
    segments = (
        mix.schedule.fillna("null", "source").orderBy("slot", "position").toPandas()
    )
    assert (
        segments.groupby("slot").n_words.cumsum()
        == segments.position + segments.n_words
    ).all()
    assert not segments.duplicated(["doc_id", "epoch", "first_word"]).any()
    slots = segments.groupby(["slot", "source"], as_index=False).n_words.sum()
    assert slots.slot.is_unique
    assert (slots.n_words[slots.source.duplicated(keep="last")] == BLOCK_WORDS).all()
    source_one_hot = pd.get_dummies(slots.source, dtype=float)
    assert (source_one_hot - source_one_hot.mean()).cumsum().abs().max().max() < 5


def test_schedule_depends_on_seed_but_not_partitioning(uneven, mix, many_partitions):
    weights_df = assign_cyclic_weights(uneven, (5, 2, 1))
    repartitioned_df = uneven.repartition(7)
    same_seed, other_seed = (
        mix_sources(repartitioned_df, weights_df, block_words=BLOCK_WORDS, seed=seed)
        for seed in (1, 2)
    )
    assert (
        {*mix.schedule.collect()}
        == {*same_seed.schedule.collect()}
        != {*other_seed.schedule.collect()}
    )


def test_excludes_unweighted_sources_and_caps_repeats_at_max_epochs(spark):
    docs = table(
        spark, [("a b", "listed"), ("c", "unlisted"), ("d", "zero"), ("e", "unset")]
    )
    weight_rows = [("listed", 1.0), ("zero", 0.0), ("unset", None), ("absent", 9.0)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    mixed_df = mix_sources(docs, weights_df, budget_share=10, max_epochs=4).repeat(docs)
    assert mixed_df.collect() == [(0, "a b", "listed")] * 4


def test_source_mix_job_on_full_corpus(spark, corpus_dir, jvm_only):
    input_pdf = (
        pd.read_parquet(f"{corpus_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
    usage = (
        queries.source_mix(spark, corpus_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert usage["size"].tolist() == [
        len(text.encode().split()) for text in input_pdf.text
    ]
    sizes = usage["size"].groupby(input_pdf.source).sum()
    targets = water_filling_targets(
        sizes, dict(zip(sizes.index, cycle([5, 2, 1]))), sizes.sum()
    )
    assert usage.source_size.tolist() == input_pdf.source.map(sizes).tolist()
    assert usage.target.tolist() == pytest.approx(
        input_pdf.source.map(targets).tolist()
    )
    assert usage.taken.groupby(input_pdf.source).sum().to_dict() == pytest.approx(
        targets, abs=0.51
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "a")]])
def test_usage_is_zero_when_input_has_no_words(spark, rows):
    usage_df = queries.build_weighted_mix(table(spark, rows)).usage()
    assert usage_df.select("size", "target", "taken").collect() == [(0, 0.0, 0)] * len(
        rows
    )
