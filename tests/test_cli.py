"""End-to-end CLI tests, from argument parsing to output tables."""

import csv

import pytest

from tests import planted
from tests.support import assert_rows
from undertone.cli import main
from undertone.jobs import JOBS


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_study_on_csv_without_ids_saves_models_that_reproduce_predictions(
    spark, tmp_path, capsys
):
    with open(tmp_path / "posts.csv", "w", newline="") as file:
        texts = [
            "\n".join(tokens) for *_, tokens in planted.generate_planted_rows(["c"])
        ]
        csv.writer(file).writerows(
            [("Corpus", "post.text"), *[("old", t) for t in texts * 2]]
        )
    input_args = [
        "--corpus",
        f"north={tmp_path}/posts.csv",
        "--text-column",
        "post.text",
    ]
    main(
        [
            *["study", *input_args, "--output", f"{tmp_path}/out", "--iterations", "3"],
            *[
                "--topics",
                "2",
                "--classifier-topics",
                "3",
                "--folds",
                "3",
                "--train-share",
                "0.6",
            ],
        ]
    )
    scores = spark.read.parquet(f"{tmp_path}/out/scores").collect()
    assert [(row.corpus, row.n_posts) for row in scores] == [("north", 300)] * 2
    assert min(row.auc for row in scores) > 0.9 and 90 < scores[0].n_validation < 150
    assert spark.read.parquet(f"{tmp_path}/out/fold_scores").count() == 2 * 3
    assert "topics" in capsys.readouterr().out

    main(
        [
            "score",
            *input_args,
            "--models",
            f"{tmp_path}/out/models",
            "--output",
            f"{tmp_path}/new",
        ]
    )
    validation_df = spark.read.parquet(f"{tmp_path}/out/validation_predictions")
    scored_df = spark.read.parquet(f"{tmp_path}/new/predictions").join(
        validation_df, "doc_id", "semi"
    )
    assert_rows(scored_df.select(*validation_df.columns), validation_df.collect())


def test_rejects_corpus_missing_text_column(spark, tmp_path):
    (tmp_path / "a").write_text("id,tweet\n")
    (tmp_path / "b").write_text("words,id\n")
    corpus_args = [f"--corpus={name}={tmp_path / name}" for name in "ab"]
    with pytest.raises(ValueError, match="tweet.* not in .*/b"):
        main(["study", *corpus_args, "--output", f"{tmp_path}/out"])


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["run", "nothing", "--data", "x"],
        ["study", "--corpus", "x", "--output", "y"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
