import pytest

from ludorec.catalog import JOBS
from ludorec.cli import main


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_applies_options_and_saves_result(spark, odd_dir, tmp_path):
    result_path = str(tmp_path / "result")
    options = ["params.rank=3", "params.max_iter=1", f"output={tmp_path}"]
    main(["run", "als_explicit", odd_dir, *options, "--save", result_path])
    assert {len(row.features) for row in spark.read.parquet(result_path).collect()} == {
        3
    }
    assert (tmp_path / "models/version=1/game_factors.parquet").is_dir()


def test_rejects_unknown_option():
    with pytest.raises(SystemExit, match="no option top; it has k"):
        main(["run", "recommend_games", "tables", "top=3"])


@pytest.mark.parametrize(
    ("command", "n_fits"),
    [
        ("trial --protocol folds --folds 2 --rank 2", 2),
        ("sweep --ranks 1 2 --max-trials 3 --test-share 0.3 --implicit", 3),
    ],
)
def test_experiments_run_on_text_files(spark, tmp_path, command, n_fits):
    lines = [f"{n % 7},{n % 5},F,sea,ink,solo,idle,,1,{n * 50}\n" for n in range(35)]
    (tmp_path / "all.txt").write_text("".join(lines))
    subcommand, *options = (
        f"{command} --max-iter 1 --layout wide --dataset d all.txt all.txt".split()
    )
    main([subcommand, str(tmp_path), str(tmp_path / "out"), *options])
    assert len(list(tmp_path.glob("out/metrics/trial-*.csv"))) == n_fits


@pytest.mark.parametrize(
    ("layout", "line", "ratings"),
    [
        (
            "activity",
            "{player},{game},{level},{level}",
            {"0.0", "1.01", "2.02", "3.03", "4.04"},
        ),
        (
            "stars",
            "{player}::{game}::{level}.5::1",
            {"0.5", "1.5", "2.5", "3.5", "4.5"},
        ),
    ],
)
def test_reads_graded_rating_layouts_from_globs_and_uris(
    spark, tmp_path, layout, line, ratings
):
    lines = [line.format(player=n % 7, game=n % 4, level=n % 5) for n in range(35)]
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(["the,header,of,each", *lines]))
    input_args = ["--globs", "--dataset", "d", "*.txt", (tmp_path / "a.txt").as_uri()]
    options = ["--layout", layout, "--strict", "--max-iter", "1"]
    main(["trial", str(tmp_path), str(tmp_path / "out"), *input_args, *options])
    predictions = "".join(
        path.read_text() for path in tmp_path.glob("out/predictions/*/part-*")
    )
    assert (
        predictions.count("\n") == 35
        and {row.split()[2] for row in predictions.splitlines()} == ratings
    )
