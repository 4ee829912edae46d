"""Hand-computed boundary cases of parsing, cleaning and profiling."""

import datetime as dt
import math

from pyspark.sql import Row

from tasteflow import schemas
from tasteflow.operators import cleaning, profiling
from tasteflow.sources import lines


def test_parse_movie_lines_latin1_quotes_and_shifted_fields(spark):
    raw = [
        (1, "10::Café Noir (1999)::Drama".encode("latin-1")),
        (2, '11::"Q" film, The (2000)::Comedy|'.encode("latin-1")),
        (3, b"3::::A"),
        (4, b"4::x"),
        (5, b""),
        (6, b"12::Part: One::Two (2001)::Drama::extra"),
        (7, b"item_id::title::genres"),
    ]
    df = lines.parse_movie_lines(spark.createDataFrame(raw, schemas.MOVIE_LINES))
    got = {r.line_no: (r.item_id, r.title, r.genres) for r in df.collect()}
    assert got[1] == (10, "Café Noir (1999)", "Drama")
    assert got[2] == (11, '"Q" film, The (2000)', "Comedy|")
    assert got[3] == (3, None, "A")
    assert got[4] == (4, "x", None)
    assert 5 not in got
    assert got[6] == (12, "Part: One", "Two (2001)")
    assert got[7] == (None, "title", "genres")


def test_parse_movie_lines_as_text_keeps_id_text(spark):
    df = lines.parse_movie_lines_as_text(spark.createDataFrame([(1, b"0042::T (1990)::A"), (2, b"x::U::B")], schemas.MOVIE_LINES))
    assert sorted(r.item_id for r in df.collect()) == ["0042", "x"]


def test_parse_user_lines_keeps_zip_text_and_spaces(spark):
    raw = [(1, "1::F::25::4::02460"), (2, "0::::::::"), (3, "5:: M ::NA::3::12345-6789"), (4, "7::M::35"), (5, "")]
    got = {r.line_no: tuple(r)[1:] for r in lines.parse_user_lines(spark.createDataFrame(raw, schemas.USER_LINES)).collect()}
    assert got[1] == (1, "F", 25, 4, "02460")
    assert got[2] == (0, None, None, None, None)
    assert got[3] == (5, " M ", None, 3, "12345-6789")
    assert got[4] == (7, "M", 35, None, None)
    assert 5 not in got


def test_malformed_lines_reasons(spark):
    raw = [(1, ""), (2, "1::F"), (3, "1::F::1::2::3::4"), (4, "x::F::1::2::3"), (5, "0::::::::"), (6, "2::M::1::2::3")]
    df = lines.malformed_lines(spark.createDataFrame(raw, schemas.USER_LINES), "user_lines", 5)
    assert {r.line_no: r.reason for r in df.collect()} == {1: "blank", 2: "too_few_fields", 3: "too_many_fields", 4: "bad_id"}


def test_exact_repeats_collapse_but_rerating_stays(spark):
    df = spark.createDataFrame([(1, 10, 4.0, 100), (1, 10, 4.0, 100), (1, 10, 5.0, 200)], schemas.RATINGS)
    assert cleaning.clean_ratings(df).count() == 2


def test_nan_dropped_but_not_counted_as_null(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 1), (1, 2, float("nan"), 1), (1, 3, None, 1)], schemas.RATINGS)
    assert cleaning.drop_incomplete_rows(df).count() == 1
    report = {r.column_name: r.null_count for r in profiling.column_report(df, "ratings").collect()}
    assert report["rating"] == 1


def test_cast_drops_unreadable_values_without_failing(spark):
    df = spark.createDataFrame([("x", "10", "4"), ("3", "11", "4.5"), ("4", "12", None)], "user_id string, item_id string, rating string")
    assert [tuple(r) for r in cleaning.cast_ratings(df).collect()] == [(3, 11, 4.5)]


def test_rating_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1, 1, 4.0, 978307199), (1, 2, 4.0, 978307200)], schemas.RATINGS)
        dates = sorted(r.rating_date for r in cleaning.clean_ratings(df).collect())
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert dates == [dt.date(2000, 12, 31), dt.date(2001, 1, 1)]


def test_genre_split_keeps_empty_and_repeated_pieces(spark):
    items = spark.createDataFrame([(1, "T", "A|B|"), (2, "U", "A|A"), (3, "V", "A | B"), (4, "W", "(no genres listed)")], schemas.MOVIES)
    got = {r.item_id: r.genres_list for r in cleaning.split_genres(items).collect()}
    assert got == {1: ["A", "B", ""], 2: ["A", "A"], 3: ["A ", " B"], 4: ["(no genres listed)"]}


def test_describe_text_columns_average_numeric_values_only(spark):
    df = spark.createDataFrame([("02460",), ("M",), ("K2A 7B3",), ("12345-6789",), ("100",)], "zip string")
    row = profiling.describe_table(df).collect()[0]
    assert row["count"] == 5
    assert math.isclose(row["mean"], (2460 + 100) / 2)
    assert row["min"] == "02460" and row["max"] == "M"


def test_describe_nan_sorts_high(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "rating double")
    row = profiling.describe_table(df).collect()[0]
    assert row["count"] == 2 and row["max"] == "NaN" and row["min"] == "1.0" and math.isnan(row["mean"])


def test_quarantine_reasons_in_rule_order(spark):
    ratings = spark.createDataFrame(
        [(1, None, 4.0, 1), (1, 10, float("nan"), 1), (1, 10, 6.0, 1), (1, 99, 4.0, 1), (0, 10, 4.0, 1), (0, 10, 4.0, 1)],
        schemas.RATINGS,
    )
    catalogue = spark.createDataFrame([Row(item_id=10)])
    classified = cleaning.classify_ratings(ratings, catalogue)
    reasons = sorted((r.reason or "") for r in classified.collect())
    assert reasons == ["", "", "nan_rating", "null_field", "rating_out_of_range", "unknown_item"]


def test_duplicate_report_counts(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 4.0, 1), (1, 10, 4.0, 1), (1, 10, 5.0, 2), (2, 10, 3.0, 1), (2, 10, 3.0, 2), (3, None, None, None), (3, None, None, None)],
        schemas.RATINGS,
    )
    row = profiling.duplicate_report(ratings).collect()[0]
    assert tuple(row) == (7, 2, 2, 1)


def test_orphan_report_always_has_both_kinds(spark):
    ratings = spark.createDataFrame([(1, 10, 4.0, 1)], schemas.RATINGS)
    users = spark.createDataFrame([Row(user_id=1)])
    items = spark.createDataFrame([Row(item_id=10)])
    assert sorted(tuple(r) for r in profiling.orphan_report(ratings, users, items).collect()) == [
        ("unknown_item", 0, 0),
        ("unknown_user", 0, 0),
    ]


def test_orphan_report_counts_per_id_before_it_looks_for_the_id(spark):
    rows = [(0, 10, 4.0, n) for n in range(5)] + [(1, 10, 4.0, 1), (2, 11, 4.0, 1)]
    users, items = spark.createDataFrame([Row(user_id=1), Row(user_id=2)]), spark.createDataFrame([Row(item_id=10)])
    report = profiling.orphan_report(spark.createDataFrame(rows, schemas.RATINGS), users, items)
    assert sorted(map(tuple, report.collect())) == [("unknown_item", 1, 1), ("unknown_user", 5, 1)]
    assert "LeftAnti" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_exports_from_text_files(spark, scratch_dir):
    from tasteflow.sources.exports import Exports

    with open(f"{scratch_dir}/ratings.dat", "w") as fh:
        fh.write("1::10::4::978307200\n2::11::5::978307199\n")
    with open(f"{scratch_dir}/movies.dat", "wb") as fh:
        fh.write('10::Café (1999)::Drama\n\n11::"Q" film, The (2000)::A|B\n'.encode("latin-1"))
    with open(f"{scratch_dir}/users.dat", "w") as fh:
        fh.write("1::F::25::4::02460\n")
    e = Exports.from_text_files(spark, f"{scratch_dir}/ratings.dat", f"{scratch_dir}/movies.dat", f"{scratch_dir}/users.dat")
    assert e.ratings.count() == 2
    titles = sorted(r.title for r in lines.parse_movie_lines(e.movie_lines).collect())
    assert titles == ['"Q" film, The (2000)', "Café (1999)"]
    assert lines.parse_user_lines(e.user_lines).collect()[0].zip_code == "02460"
    assert [(r.line_no, r.reason) for r in lines.malformed_lines(e.movie_lines, "movie_lines", 3, encoding=lines.LATIN_1).collect()] == [(2, "blank")]


def test_text_lines_are_numbered_over_read_blocks_and_files(spark, scratch_dir):
    from tasteflow.sources.exports import _whole_lines

    written = [f"{n}::{'x' * (n % 90)}" if n % 7 else "" for n in range(1, 3001)]
    for part in range(3):
        with open(f"{scratch_dir}/part-{part}.txt", "w") as fh:
            fh.write("".join(f"{line}\n" for line in written[part * 1000 : part * 1000 + 1000]))
    sizes = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.files.openCostInBytes": "100"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        rows = _whole_lines(spark, f"{scratch_dir}/part-*.txt", "\n").collect()
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    assert sorted((r.line_no, bytes(r.line).decode()) for r in rows) == list(enumerate(written, 1))


def test_rating_date_in_another_zone(spark):
    df = spark.createDataFrame([(1, 1, 4.0, 978307200)], schemas.RATINGS)
    assert cleaning.add_rating_date(df, "America/Los_Angeles").collect()[0].rating_date == dt.date(2000, 12, 31)


def test_late_arrivals_match_a_running_maximum(spark, scratch_dir):
    import random

    rnd = random.Random(3)
    ts = []
    clock = 1_600_000_000
    for _ in range(3000):
        clock += rnd.randint(0, 600)
        ts.append(clock - (rnd.randint(1, 30) * 86400 if rnd.random() < 0.05 else 0))
    ts[10] = None
    rows = [(1, 1, 4.0, t) for t in ts]
    for k in range(3):
        part = rows[k * 1000 : (k + 1) * 1000]
        spark.createDataFrame(part, schemas.RATINGS).coalesce(1).write.parquet(f"{scratch_dir}/ratings/part={k}")
    export = spark.read.schema(schemas.RATINGS).parquet(*[f"{scratch_dir}/ratings/part={k}" for k in range(3)])
    expect, best = {}, None
    for t in ts:
        if t is None:
            continue
        late = 0 if best is None or t >= best else math.ceil((best - t) / 86400)
        expect[late] = expect.get(late, 0) + 1
        best = t if best is None else max(best, t)
    assert sorted({r.late_days: r.rows for r in profiling.late_arrivals(export).collect()}.items()) == sorted(
        {r.late_days: r.rows for r in profiling.late_arrivals(export, block_rows=128).collect()}.items()
    )
    got = {r.late_days: r.rows for r in profiling.late_arrivals(export, block_rows=128).collect()}
    assert got == expect


def test_arrival_blocks_are_small_enough_to_spread_over_tasks():
    """Large blocks that fall into one task by chance would make it sort a multiple of the others' rows."""
    assert 1_000_000 / profiling.ARRIVAL_BLOCK_ROWS >= 8
