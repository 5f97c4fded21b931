"""Column helpers and small operators on invented rows, odd ones included."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tablelab.functions.dates import calendar_parts
from tablelab.functions.keys import is_train, split_bucket, train_test
from tablelab.functions.numeric import pearson
from tablelab.operators.cleaning import dedupe, fill_constant, recode
from tablelab.operators.ranking import with_position


def test_split_bucket_matches_md5_rule(spark):
    keys = [0, 17, 42, 10**12, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.b for r in df.select("k", split_bucket("k").alias("b")).collect()}
    for k in keys:
        want = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 100
        assert got[k] == want


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r.k for r in df.repartition(7).where(is_train("k")).collect()}
    b = {r.k for r in df.repartition(3, "k").where(is_train("k")).collect()}
    train, test = train_test(df, "k")
    assert a == b
    assert train.count() + test.count() == 2000 and not a & {r.k for r in test.collect()}


def test_recode_touches_only_its_column(spark):
    # Invented rows: the text mentions the class words but must stay as it is.
    df = spark.createDataFrame([("spam", "spam or ham?"), ("ham", "ham"), ("other", "x")], "cls string, text string")
    rows = recode(df, "cls", {"spam": 1, "ham": 0}, out="label").collect()
    assert [(r.label, r.text) for r in rows] == [(1.0, "spam or ham?"), (0.0, "ham"), (None, "x")]


def test_fill_constant_skips_other_types(spark):
    df = spark.createDataFrame([(None, None, float("nan"))], "person string, n int, sales double")
    r = fill_constant(df, {"person": "No name", "sales": 0.0}).first()
    assert (r.person, r.n, r.sales) == ("No name", None, 0.0)


def test_pearson_guards(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None)], "a double, b double")
    assert df.agg(pearson("a", "b")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert one.agg(pearson("a", "b")).first()[0] is None
    good = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9), (None, 1.0)], "a double, b double")
    assert good.agg(pearson("a", "b")).first()[0] == pytest.approx(0.99897, abs=1e-4)


def test_calendar_parts_iso_week(spark):
    df = spark.createDataFrame([("2021-01-03 23:59:59",), ("2024-12-30 00:00:00",)], "s string").select(
        F.to_timestamp_ntz("s").alias("t")
    )
    rows = df.select(*[c.alias(n) for n, c in calendar_parts("t", "", "d").items()]).collect()
    assert (rows[0].week_of_year, rows[0].hour, rows[0].d) == (53, 23, "2021-01-03")
    assert (rows[1].week_of_year, rows[1].day_of_year, rows[1].year) == (1, 365, 2024)


def test_positions_with_ties_nulls_and_repeats(spark):
    # Invented rows: a hot value shared by most rows, nulls, and a repeated key.
    rows = [(i, 7.0) for i in range(300)] + [(1000 + i, None) for i in range(20)] + [(2000, -1.0), (2000, -1.0)]
    df = dedupe(spark.createDataFrame(rows, "id long, v double").repartition(5), ["id"])
    out = with_position(df, [F.col("v").asc_nulls_first(), F.col("id").asc()]).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, 322))
    assert [r.id for r in out[:20]] == list(range(1000, 1020))
    assert out[20].id == 2000 and [r.id for r in out[21:]] == list(range(300))


def test_top_n_with_fewer_rows_than_n(spark):
    from tablelab.operators.ranking import top_n

    df = spark.createDataFrame([(2, "b"), (1, "a")], "k long, v string")
    rows = top_n(df, [F.col("k").asc()], 5).collect()
    assert [(r.pos, r.k) for r in rows] == [(1, 1), (2, 2)]


def test_first_by_group_with_nulls_and_ties(spark):
    from tablelab.operators.ranking import first_by_group

    # Invented rows: a group whose values are all null, and a tie on the value.
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, None), ("b", 1, 3.0), ("b", 2, 3.0), ("b", 3, 1.0), (None, 9, 0.5)],
        "g string, id int, v double",
    )
    best = first_by_group(df, ["g"], [F.col("v"), -F.col("id")], ["id", "v"])
    got = {r.g: (r.id, r.v) for r in best.collect()}
    assert got == {"a": (1, None), "b": (1, 3.0), None: (9, 0.5)}


def test_command_line_runs_a_job(spark, small_dir):
    import tempfile

    from tablelab.__main__ import main, resolve

    out = tempfile.mkdtemp(prefix="tablelab-cli-") + "/result"
    assert main(["prices.yearly_average_close", small_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["ticker", "year", "avg_close"] and written.count() > 0
    assert resolve("ingest.load_bookings").__name__ == "load_bookings"
    with pytest.raises(SystemExit):
        resolve("prices")
