"""Check reading inputs and writing outputs. All file contents are synthetic test data."""

import csv
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratinglens.functions.csv_fields import MISSING_VALUES
from ratinglens.sources import keyed_table, scratch
from ratinglens.sources.csv_files import read_csv, write_csv
from ratinglens.sources.json_records import publish_json
from ratinglens.sources.logs import split_into_batches
from ratinglens.sources.raw_files import read_lines, write_files
from ratinglens.sources.schemas import BOOKS, RATINGS, RAW_LINES, MissingColumnError
from ratinglens.sources.store import Store
from ratinglens.sources.tables import InputReader, read_table
from tests.support import assert_rows, make_df


def test_interrupted_or_repeated_run_leaves_one_complete_snapshot(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out [1]"))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.publish("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.snapshot() as commit:
        commit.write("numbers", spark.range(50))
        raise KeyboardInterrupt
    assert_rows(Store(spark, store.path).read("numbers"), [(0,), (1,)])

    store.publish("numbers", spark.range(1))
    assert_rows(store.read("numbers"), [(0,)])
    assert store.superseded() == [f"{store.path}/000001", f"{store.path}/000002"]


def test_append_is_idempotent_per_batch_label(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for label in ("2024/03/01 *", 1, "2024/03/01 *", 10, 1):
        store.append(label, numbers=spark.range(1))
    assert store.read("numbers").count() == 3


@pytest.mark.parametrize("session", ["spark", "no_broadcast"])
def test_upsert_keeps_highest_version_in_any_order_and_after_compaction(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    schema = "key string, version int, value string"
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), ["key"], ["version"], compact_after=2
    )
    table.create(
        make_df(
            spark,
            schema,
            [("a", None, "start"), ("b", None, "start"), (None, None, "start")],
        )
    )
    table.upsert(
        "first",
        make_df(spark, schema, [("a", 5, None), ("a", 4, "older"), (None, 1, "set")]),
    )
    table.upsert("second", make_df(spark, schema, [("c", 1, "new")]))
    assert len(table.store.current()) == 1
    table.upsert("late", make_df(spark, schema, [("a", 3, "late"), (None, 2, "again")]))
    table.upsert("first", make_df(spark, schema, [("b", 9, "a repeated label")]))
    assert_rows(
        table.read(),
        [("a", 5, None), ("b", None, "start"), (None, 2, "again"), ("c", 1, "new")],
    )


def test_json_records_include_explicit_nulls(spark, tmp_path):
    rows = [('a "b"\n\U0001f4da', None), (None, 0.5)]
    published_df = publish_json(
        Store(spark, str(tmp_path)),
        "rows",
        make_df(spark, "title string, score double", rows),
    )
    assert_rows(published_df, rows)
    assert '"score":null' in "".join(
        path.read_text() for path in tmp_path.glob("*/rows/*.json")
    )


def test_loop_keeps_only_latest_state_in_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": f"{tmp_path}/"}
    )
    assert scratch.new_scratch_path(session, "trial").startswith(
        f"{tmp_path}/ratinglens/trial-"
    )

    state = scratch.LoopState(spark)
    initial_df = state.advance(spark.range(3))
    old_file = initial_df.inputFiles()[0]
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in old_file
    assert state.advance(initial_df.filter("id > 0")).count() == 2
    assert not Path(old_file.removeprefix("file:")).exists()


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        inner_file = Path(
            scratch.materialize(outer_df).inputFiles()[0].removeprefix("file:")
        )
        assert inner_file.exists()
    assert not inner_file.exists() and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = ["" if number % 50 == 7 else f"line {number}" for number in range(1, 1001)]
    (tmp_path / "a b+c.csv").write_bytes("\r\n".join(lines).encode())
    expected = [("a b+c.csv", number, text) for number, text in enumerate(lines, 1)]
    assert_rows(
        read_lines(session, str(tmp_path)).select(*RAW_LINES.essential), expected
    )


def test_lines_round_trip_through_chunked_writes(spark, tmp_path):
    file_names = "a.csv", "_x/=%", "", "ж" * 300
    lines = [
        (name, number, f" text {number}\r")
        for name in file_names
        for number in (-1, 2, 3, 7, 10, 10**12)
    ]
    write_files(
        make_df(spark, RAW_LINES, lines[::-1]),
        str(tmp_path / "files"),
        lines_per_piece=8,
    )
    assert_rows(
        read_lines(spark, str(tmp_path / "files"))
        .filter("line_text != ''")
        .select(*RAW_LINES.essential),
        lines,
    )


def test_csv_columns_are_selected_by_name_and_cast_to_requested_types(spark, tmp_path):
    path = tmp_path / "books.csv"
    path.write_text(
        'Note,Year,ISBN\n"a \\"b\\", c",n.d.,0000000001\nNA,34.0,0000000003\n'
    )
    assert read_csv(spark, str(path), ["ISBN"], escape="\\").dtypes == [("ISBN", "int")]
    typed_df = read_csv(
        spark,
        str(path),
        ["ISBN", "Year", "Note"],
        {"Year": "int"},
        missing=MISSING_VALUES,
        escape="\\",
    )
    assert_rows(typed_df, [("0000000001", None, 'a "b", c'), ("0000000003", 34, None)])
    with pytest.raises(MissingColumnError, match="no column Title"):
        read_csv(spark, str(path), ["Title"])


def test_catalogue_with_multiline_fields_round_trips_through_csv(spark, tmp_path):
    rows = [
        ("09", ' two\n"lines", \\ ', "Ann"),
        ("08", "ends in a break\n", "Bo"),
        ("07", None, "Cy"),
        ("06", ",\n\nthree", "and\none more"),
    ]
    books_df = make_df(
        spark, "ISBN string, Book-Title string, Book-Author string", rows
    )
    write_csv(books_df.coalesce(1), str(tmp_path / "books"))
    expected = [(book_seq, *row) for book_seq, row in enumerate(rows, 1)]
    assert_rows(read_table(spark, f"csv:{tmp_path}/books", BOOKS), expected)
    assert_rows(read_csv(spark, str(tmp_path / "books"), multiline=True), rows)


def test_records_of_any_length_are_parsed_across_split_boundaries(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    titles = ["\n".join(["looks,like,a record"] * n_lines) for n_lines in (51, 5000)]
    titles += ['"quoted",\n' * 9000, "Hi, there\\", 'a \\"\nb', "one\r\ntwo\n", "\n"]
    rows = [
        (f"0{number}", title, f"\nAuthor {number}")
        for number, title in enumerate(titles)
    ]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("ISBN", "Book-Title", "Book-Author"), *rows])
    (tmp_path / "b.csv").write_text(
        'ISBN,Book-Title,Book-Author\n09,"a \\"b\\", c",Ann\n'
    )
    expected = [
        (book_seq, *row)
        for book_seq, row in enumerate([*rows, ("09", 'a "b", c', "Ann")], 1)
    ]
    assert_rows(read_table(session, str(tmp_path), BOOKS), expected)


def test_files_with_different_schemas_are_read_as_one_table(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("User-ID,ISBN,Book-Rating\n1,01,5\n2,02,five\n")
    (tmp_path / "b.csv").write_text(
        '"Book-Rating",Note,ISBN,User-ID\n1,"cut short\n2,z,04,4\n7.5,"x, y",03,NULL\n'
    )
    input_reader = InputReader(spark)
    valid_rows = [(1, "01", 5.0, None), (4, "04", 2.0, "z"), (None, "03", 7.5, "x, y")]
    assert_rows(input_reader.read(str(tmp_path), RATINGS), valid_rows)
    malformed_rows = [
        ("a.csv", 3, "number", "2,02,five"),
        ("b.csv", 2, "quoting", '1,"cut short'),
    ]
    assert_rows(input_reader.leftovers["quarantine"].drop("table_name"), malformed_rows)
    assert "2 damaged lines" in caplog.text
    (tmp_path / "c.csv").write_text("User-ID,ISBN\n1,01\n")
    with pytest.raises(
        MissingColumnError, match=r"c\.csv in .* has no column Book-Rating"
    ):
        read_table(spark, str(tmp_path), RATINGS)


def test_csv_input_accepts_schema_column_names_and_varied_numeric_formats(
    spark, tmp_path
):
    (tmp_path / "export").write_text("user_id,isbn,rating\n34.0,01,1e1\n,02,inf\n")
    assert_rows(
        read_table(spark, f"csv:{tmp_path}/export", RATINGS),
        [(34, "01", 10.0), (None, "02", math.inf)],
    )
    with pytest.raises(MissingColumnError, match=r"no column title \(Book-Title\)"):
        read_table(spark, f"csv:{tmp_path}/export", BOOKS)


def test_catalog_table_is_read_by_name(spark):
    session = spark.newSession()
    make_df(
        session, "Book-Title string, isbn string", [("B", "2"), ("A", "1")]
    ).createTempView("editions")
    assert_rows(
        read_table(session, "table:editions", BOOKS).select("book_seq", "title"),
        [(1, "A"), (2, "B")],
    )
    with pytest.raises(MissingColumnError, match="author"):
        read_table(session, "table:editions", BOOKS, ["author"])


def test_batches_contain_every_row_once_and_in_order(spark):
    batches = split_into_batches(spark.range(90), "id")
    assert not batches.keys() & split_into_batches(spark.range(91), "id").keys()
    batch_stats = [
        batch_df.agg(F.min("id"), F.max("id"), F.count("*")).first()
        for batch_df in batches.values()
    ]
    assert len(batch_stats) == 3 and sum(size for _, _, size in batch_stats) == 90
    assert all(
        previous[1] < current[0]
        for previous, current in zip(batch_stats, batch_stats[1:])
    )
