"""End-to-end tests of the CLI jobs, using a catalogue small enough to verify by hand."""

import csv
import json
from datetime import UTC, datetime

import pytest

from ratinglens import cli
from ratinglens.jobs import ingest, upkeep
from ratinglens.models.titles import TitleModel
from ratinglens.sources.schemas import (
    BOOK_UPDATES,
    BOOKS,
    RATING_FEED,
    RATINGS,
    READERS,
    TITLE_REQUESTS,
)
from ratinglens.sources.store import Store
from tests.shelf import ALPHA_NEIGHBOURS, BOOK_ROWS, RATING_ROWS, READER_ROWS
from tests.support import assert_rows, write_table

MONDAY = datetime(2024, 3, 4, tzinfo=UTC)
TUESDAY = datetime(2024, 3, 5, tzinfo=UTC)


def run(spark, command, **options):
    args = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    ]
    return cli.main([command, *args], spark)


def write_csv_file(path, schema, rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [[field.header for field in schema.csv_fields], *rows]
        )
    return path.parent


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    write_csv_file(
        input_dir / "books" / "all.csv", BOOKS, [row[1:] for row in BOOK_ROWS]
    )
    write_csv_file(input_dir / "ratings" / "all.csv", RATINGS, RATING_ROWS)
    for schema, rows in (
        (BOOKS, BOOK_ROWS),
        (READERS, READER_ROWS),
        (RATINGS, RATING_ROWS),
    ):
        write_table(input_dir / f"{schema.name}.parquet", schema, rows)
    write_table(
        input_dir / "requests.parquet",
        TITLE_REQUESTS,
        [(1, "Beta"), (1, "Beta"), (2, "beta"), (3, None)],
    )
    return input_dir


@pytest.fixture(scope="module")
def model(spark, inputs):
    options = {
        "books": inputs / "books",
        "ratings": inputs / "ratings.parquet",
        "min_ratings": 2,
    }
    assert run(spark, "build-model", **options, output=inputs / "model") == 0
    return inputs / "model"


def read_alpha_neighbours(spark, output_dir):
    return (
        Store(spark, str(output_dir))
        .read("neighbours")
        .filter("query_title = 'Alpha'")
        .drop("query_title")
    )


def test_analyse_writes_report_sections_and_logs_input_schemas(
    spark, inputs, tmp_path, caplog
):
    table_paths = {
        name: inputs / f"{name}.parquet" for name in ("books", "readers", "ratings")
    }
    assert run(spark, "analyse", **table_paths, title="Alpha", output=tmp_path) == 0
    store = Store(spark, str(tmp_path))
    bands = ["21-25", "26-30", "56-60", "6-10", "96-100"]
    assert_rows(
        store.read("ages"),
        [(position, band, 1) for position, band in enumerate(bands, 1)],
    )
    assert_rows(
        store.read("band_top"),
        [(1, "10-20", "Alpha", 3), (2, "21-30", "Delta", 1), (3, "51+", "Alpha", 1)],
    )
    assert_rows(store.read("spot_check"), [(1, "Alpha", 4, 2.5)])
    assert_rows(store.read("preview"), BOOK_ROWS[:5])
    assert (
        "table_name=readers, column_name=age, position=2, data_type=double"
        in caplog.text
    )


def test_similar_titles_runs_from_saved_model_without_ratings(spark, model, tmp_path):
    assert run(spark, "similar-titles", model=model, output=tmp_path) == 0
    assert_rows(read_alpha_neighbours(spark, tmp_path), ALPHA_NEIGHBOURS)


def test_recommendations_use_metadata_of_first_rated_edition(
    spark, inputs, model, tmp_path
):
    requests_path = inputs / "requests.parquet"
    assert (
        run(
            spark,
            "recommend-titles",
            model=model,
            requests=requests_path,
            neighbours=1,
            output=tmp_path,
        )
        == 0
    )
    recommendations = Store(spark, str(tmp_path)).read("recommendations")
    assert_rows(
        recommendations, [(1, "Beta", 1, "Alpha", None, "2001", "P2", "l2", 0.0)]
    )


def test_responses_are_written_as_json_lines(spark, inputs, model, tmp_path):
    assert (
        run(
            spark,
            "answer-requests",
            model=model,
            requests=inputs / "requests.parquet",
            output=tmp_path,
        )
        == 0
    )
    lines = [
        line
        for path in tmp_path.glob("*/responses/*.json")
        for line in path.read_text().splitlines()
    ]
    responses = {row["request_id"]: row["response"] for row in map(json.loads, lines)}
    actual = [
        (request_id, "message" in body, len(body["recommendations"]))
        for request_id, body in responses.items()
    ]
    assert len(lines) == 3
    assert sorted(actual) == [(1, False, 4), (2, True, 4), (3, True, 4)]


def test_try_random_title_reports_sizes_and_writes_lines_in_order(
    spark, inputs, tmp_path, capsys
):
    table_paths = {name: inputs / f"{name}.parquet" for name in ("books", "ratings")}
    assert (
        run(spark, "try-random-title", **table_paths, min_ratings=2, output=tmp_path)
        == 0
    )
    (file,) = tmp_path.glob("*/lines/*.txt")
    assert file.read_text() == capsys.readouterr().out
    assert [line[:2] for line in file.read_text().splitlines()] == [
        "Re",
        "1:",
        "2:",
        "3:",
        "4:",
    ]
    store = Store(spark, str(tmp_path))
    assert_rows(store.read("sizes"), [(10, 15, 5, 5, 10)])
    assert_rows(store.read("ratings_per_title"), [(6, 2.0, 0.4**0.5, 1, 2, 2, 2, 3)])


def test_build_model_fails_and_logs_missing_column_name(
    spark, inputs, tmp_path, caplog
):
    books_path = write_table(
        tmp_path / "books.parquet", "isbn string, title string", []
    )
    assert (
        run(
            spark,
            "build-model",
            books=books_path,
            ratings=inputs / "ratings.parquet",
            output=tmp_path / "model",
        )
        == 1
    )
    assert "has no column author (Book-Author)" in caplog.text
    assert not (tmp_path / "model").exists()


def test_check_csv_validates_files_without_loading(spark, tmp_path):
    # The malformed line is synthetic test data.
    input_dir = write_csv_file(
        tmp_path / "in" / "users.csv", READERS, [(1, 34.5), (2,)]
    )
    assert run(spark, "check-csv", delivery=input_dir, output=tmp_path / "out") == 0
    columns, quarantine = Store(spark, str(tmp_path / "out")).read_together(
        "columns", "quarantine"
    )
    assert_rows(
        columns,
        [("users.csv", 1, "User-ID", "int", 1), ("users.csv", 2, "Age", "double", 1)],
    )
    assert_rows(quarantine, [("users.csv", 3, "field_count", "2")])


def test_load_csv_ingests_each_file_once(spark, tmp_path):
    # The malformed line is synthetic test data.
    input_dir = write_csv_file(
        tmp_path / "in" / "monday.csv", READERS, [(1, 34), ("one", 35)]
    )
    for _ in range(2):
        assert (
            run(
                spark,
                "load-csv",
                table="readers",
                delivery=input_dir,
                output=tmp_path / "out",
            )
            == 0
        )
    write_csv_file(input_dir / "tuesday.csv", READERS, [(2, "NA")])
    write_csv_file(input_dir / "wednesday.csv", READERS, [(3, 50)])
    table = ingest.LoadedTable(spark, str(tmp_path / "out"), READERS).load(
        str(input_dir), files_at_once=1
    )
    assert_rows(
        table.rows().drop("file_name"), [(2, 1, 34.0), (2, 2, None), (2, 3, 50.0)]
    )
    assert_rows(table.quarantine(), [("monday.csv", 3, "number", "one,35")])
    with pytest.raises(FileExistsError, match="monday.csv"):
        table.load(
            str(
                write_csv_file(
                    tmp_path / "next week" / "monday.csv", READERS, [(3, 50)]
                )
            )
        )


def test_retry_after_failure_skips_completed_ingestion(spark, inputs, tmp_path):
    options = {
        "books": inputs / "books",
        "ratings": inputs / "ratings",
        "min_ratings": 2,
        "output": tmp_path,
    }
    with pytest.raises(ValueError, match="at least one neighbour"):
        run(spark, "csv-to-neighbours", **options, neighbours=0)
    assert run(spark, "csv-to-neighbours", **options) == 0
    assert [
        path.name
        for name in ("books", "ratings")
        for path in (tmp_path / name).glob("0*")
    ] == ["000001"] * 2
    assert_rows(read_alpha_neighbours(spark, tmp_path / "neighbours"), ALPHA_NEIGHBOURS)


def test_late_arriving_update_does_not_undo_newer_delete(spark, inputs, tmp_path):
    nulls = [None] * 5
    batches = {
        "first": [
            (2, "0000000004", None, *nulls, True, TUESDAY),
            (3, "new", "Zeta", *nulls, False, MONDAY),
        ],
        "late": [
            (4, "0000000004", "Beta again", *nulls, False, MONDAY),
            (5, "new", "Eta", *nulls, False, MONDAY),
        ],
    }
    for batch_id in ("first", "late", "first"):
        updates_path = write_table(
            tmp_path / f"{batch_id}.parquet", BOOK_UPDATES, batches[batch_id]
        )
        run(
            spark,
            "merge-books",
            books=inputs / "books.parquet",
            updates=updates_path,
            batch=batch_id,
            output=tmp_path / "out",
        )
    unchanged_rows = [(row[1], row[2], None) for row in BOOK_ROWS if row[2] != "Beta"]
    catalogue = upkeep.Catalogue(spark, str(tmp_path / "out")).read()
    assert_rows(
        catalogue.select("isbn", "title", "update_id"),
        [*unchanged_rows, ("new", "Eta", 5)],
    )


def test_merge_keeps_latest_rating_regardless_of_batch_order(spark, inputs, tmp_path):
    ratings_path = inputs / "ratings.parquet"
    for event in (
        (1, 1, "0000000004", 0, None, TUESDAY),
        (2, 1, "0000000004", 9, MONDAY, TUESDAY),
    ):
        feed_path = write_table(tmp_path / f"{event[0]}.parquet", RATING_FEED, [event])
        run(
            spark,
            "merge-ratings",
            ratings=ratings_path,
            feed=feed_path,
            batch=event[0],
            output=tmp_path / "out",
        )
    current_ratings = upkeep.CurrentRatings(spark, str(tmp_path / "out")).read()
    assert_rows(
        current_ratings.filter("isbn = '0000000004'").drop("isbn"),
        [(1, 0.0, 1), (2, 8.0, None)],
    )


def test_refresh_deduplicates_events_and_adds_newly_eligible_title(
    spark, inputs, tmp_path
):
    feed_path = write_table(
        tmp_path / "feed.parquet",
        RATING_FEED,
        [(1, 3, "0000000009", 4, MONDAY, MONDAY)] * 2,
    )
    table_paths = {name: inputs / f"{name}.parquet" for name in ("books", "ratings")}
    assert (
        run(
            spark,
            "refresh-model",
            **table_paths,
            feed=feed_path,
            batch="first",
            min_ratings=2,
            output=tmp_path / "out",
        )
        == 0
    )
    model = upkeep.RefreshableModel(spark, str(tmp_path / "out"))
    for batch_id in ("first", "sent again"):
        model.merge(batch_id, spark.read.parquet(feed_path))
    assert_rows(
        model.publish(2).filter("is_new OR n_added > 0"), [("Rare", 2, 1, 1, 7.0, True)]
    )
    assert TitleModel.load(spark, model.model_path).space.size == 6


def test_lists_and_runs_builtin_queries(spark, inputs, tmp_path, capsys):
    assert cli.main(["list-queries"]) == 0
    assert "best_title: The best rated title" in capsys.readouterr().out
    assert run(spark, "query", name="best_title", data=inputs, output=tmp_path) == 0
    assert_rows(Store(spark, str(tmp_path)).read("best_title"), [(1, "Rare", 10.0, 1)])
