"""Tests for publishing results to fixed paths: the directory swap and the rating model refresh."""

import json
from pathlib import Path

import pytest

from footfall.jobs.retraining import refresh_rating_model
from footfall.operators.recommend.factors import FactorModel
from footfall.queries import ratings
from footfall.queries.deliveries_sql import RATING_UPSERT
from footfall.queries.ratings_sql import COLD_START_SPLIT, RATING_DEVIATIONS
from footfall.sources.files import SharedPath
from footfall.sources.publishing import Publication, list_superseded_results
from footfall.sources.schemas import RATING
from footfall.sources.store import Store
from tests.support import assert_rows_equal, get_data_folder, run_sql, write_rows


@pytest.fixture
def publish(spark, tmp_path):
    def publish_file(name):
        with Publication(spark, str(tmp_path), "result").replace() as staging_dir:
            Path(staging_dir).mkdir()
            (Path(staging_dir) / name).touch()

    return publish_file


def files_of(folder: Path | str) -> list[str]:
    return [path.name for path in Path(folder).glob("[!_.]*")]


def test_publish_replaces_entire_result_and_retains_previous_version(
    spark, publish, tmp_path
):
    publish("first")
    publish("second")
    assert files_of(tmp_path) == ["result"] and files_of(tmp_path / "result") == [
        "second"
    ]
    assert list(map(files_of, list_superseded_results(spark, str(tmp_path)))) == [
        ["first"]
    ]


def test_failed_publish_leaves_no_partial_output(publish, tmp_path):
    publish("first")
    with pytest.raises(FileNotFoundError):
        publish("no such folder/second")
    assert [path.name for path in tmp_path.iterdir()] == ["result"]
    assert files_of(tmp_path / "result") == ["first"]


@pytest.mark.parametrize(
    ("n_moves", "expected"), [(0, "first"), (1, "second"), (2, "second")]
)
def test_publish_recovers_from_interruption_at_any_rename(
    spark, publish, tmp_path, n_moves, expected
):
    publish("first")
    remaining_moves = [SharedPath.move_to] * n_moves

    def move_or_interrupt(path, target):
        if not remaining_moves:
            raise KeyboardInterrupt
        remaining_moves.pop()(path, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "move_to", move_or_interrupt)
        publish("second")
    assert files_of(Publication(spark, str(tmp_path), "result").path) == [expected]


def test_publish_does_not_overwrite_unmanaged_folder(publish, tmp_path):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "precious").touch()
    with pytest.raises(FileExistsError, match="left alone"):
        publish("first")
    assert files_of(tmp_path / "result") == ["precious"]


def test_model_is_published_only_if_rmse_does_not_regress(spark, tmp_path):
    pairs = [(f"u{user}", f"b{business}") for user in range(5) for business in range(5)]
    train_path = write_rows(
        tmp_path / "train.parquet", [(*pair, 2.0) for pair in pairs], RATING
    )
    val_rows = [("u0", "b0", 5.0), ("u1", "b1", 4.0), ("newcomer", "b0", 4.0)]
    val_path = write_rows(tmp_path / "val.parquet", val_rows, RATING)
    current_dir = tmp_path / "current"
    corrections = [
        f"{user},{business},5" for user, business in [*pairs, ("newcomer", "b0")]
    ]
    (corrections_path := tmp_path / "lines.csv").write_text(
        "\n".join(["u0,b1,1", *corrections])
    )

    def refresh(deliveries_path):
        return refresh_rating_model(
            spark, train_path, val_path, str(tmp_path), deliveries_path, 2, 2
        )

    def read_published_files():
        return {
            path: path.read_bytes() for path in current_dir.rglob("*") if path.is_file()
        }

    baseline = refresh("")
    improved = refresh(str(corrections_path))
    assert baseline.is_published and improved.is_published
    assert improved.rmse < improved.incumbent_rmse == baseline.rmse
    assert_rows_equal(
        improved.predictions.filter("is_cold"), [("newcomer", "b0", 4.0, True, 3.0)]
    )
    files_before = read_published_files()
    assert not refresh("").is_published and read_published_files() == files_before
    assert refresh(str(corrections_path)).is_published

    published_df = spark.read.csv(
        f"{current_dir}/predictions", header=True, inferSchema=True
    )
    assert_rows_equal(published_df, improved.predictions.select(published_df.columns))
    model = FactorModel.load(Store(spark, f"{current_dir}/model"))
    assert_rows_equal(
        model.score(improved.predictions.select(RATING.names)), improved.predictions
    )
    assert spark.read.parquet(f"{current_dir}/model/vectors").count() == 10
    assert (
        json.loads((current_dir / "report.json").read_text())["rmse"] == improved.rmse
    )


def test_model_refresh_evaluates_both_runs_and_publishes_best_on_sample_data(spark):
    folder = get_data_folder("sf0.01")
    rows = ratings.rating_model_refresh(spark, folder).collect()
    val_pairs = {row[:2] for row in run_sql(folder, COLD_START_SPLIT)[1]}
    rmse_by_run = {}
    for run_number, train_sql in enumerate([RATING_DEVIATIONS, RATING_UPSERT], start=1):
        train_rows = [
            row[:3] for row in run_sql(folder, train_sql)[1] if row[:2] not in val_pairs
        ]
        users, businesses = {row[0] for row in train_rows}, {
            row[1] for row in train_rows
        }
        mean = sum(row[2] for row in train_rows) / len(train_rows)
        run_rows = [row for row in rows if row.run_number == run_number]
        assert_rows_equal(
            [(row.user_id, row.business_id, row.is_cold) for row in run_rows],
            [
                (user, business, user not in users or business not in businesses)
                for user, business in val_pairs
            ],
        )
        warm_rows = [row for row in run_rows if not row.is_cold]
        squared_error = sum((row.stars - row.prediction) ** 2 for row in warm_rows)
        assert squared_error < 0.9**2 * sum(
            (row.stars - mean) ** 2 for row in warm_rows
        )
        squared_error += sum((row.stars - 3) ** 2 for row in run_rows if row.is_cold)
        (rmse_by_run[run_number],) = {row.rmse for row in run_rows}
        assert rmse_by_run[run_number] == pytest.approx(
            (squared_error / len(run_rows)) ** 0.5
        )
    published_runs = {row.run_number for row in rows if row.is_published}
    assert published_runs == {2 if rmse_by_run[2] <= rmse_by_run[1] else 1}
