"""Tables of observations that last between runs: reruns, stops, batches in any order and corrections."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, data_dir, duck

from meteoframe.plans import curation, quality
from meteoframe.sources import lasting, tables

LINES = "file_name string, line_no long, line string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_second_curation_of_same_input_changes_nothing(spark, tmp_path, scale):
    folder, table = data_dir(scale), str(tmp_path / "table")
    want = duck(folder).execute(curation.CURATE_TEMPERATURE_READINGS_SQL).fetchall()
    for _ in range(2):
        assert_same_rows(curation.curate_temperature_readings(spark, folder, table).collect(), want)


def test_curation_takes_in_readings_added_to_a_folder(spark, tmp_path):
    readings, table = tables.temperature(spark, data_dir("sf0.001")).where("obs_date >= '2005-01-01'"), str(tmp_path / "table")
    early = F.col("received_at") < F.lit("2010-01-01").cast("timestamp_ntz")
    for part in (early, ~early):
        readings.where(part).write.mode("append").parquet(f"{tmp_path}/in/temperature_readings.parquet")
        found = curation.curate_temperature_readings(spark, f"{tmp_path}/in", table)
    assert_same_rows(found.collect(), quality.curate(readings).collect())


def test_curation_in_batches_with_a_stop_equals_one_merge(spark, tmp_path):
    readings, table = tables.temperature(spark, data_dir("sf0.001")).where("obs_date >= '2005-01-01'"), str(tmp_path / "table")
    late = F.col("received_at") >= F.lit("2010-01-01").cast("timestamp_ntz")
    curation.merge_readings(readings.where(late), table, "late")

    def stop(rows):
        raise InterruptedError

    early = readings.where(~late & F.col("obs_time").isNotNull()).withColumn("batch", F.lit("early"))
    with pytest.raises(InterruptedError):
        lasting.merge_batches(early, ["early"], table, F.trunc("obs_date", "year"), stop)
    curation.merge_readings(readings.where(~late), table, "early")
    assert_same_rows(curation.curated_table(spark, table).collect(), quality.curate(readings).collect())


def test_merge_deals_few_rows_to_each_task(spark, tmp_path, monkeypatch):
    # Made-up readings of one station and year, each of them twice, in one file.
    monkeypatch.setattr(lasting, "ROWS_PER_TASK", 500, raising=False)
    day, time = F.date_add(F.lit("2001-01-01").cast("date"), (F.col("id") % 300).cast("int")), F.format_string("%02d:00:00", F.floor(F.col("id") % 6000 / 300))
    readings = spark.range(0, 12000, 1, 1).select(
        F.lit("7").alias("station"), day.alias("obs_date"), time.alias("obs_time"), F.col("id").cast("double").alias("air_temp"),
        F.lit("G").alias("quality"), F.lit("2002-01-01").cast("timestamp_ntz").alias("received_at"),
    )
    dealt = []

    def resolve(rows):
        for frame in (rows, quality.curate(rows)):
            dealt.append([row["count"] for row in frame.groupBy(F.spark_partition_id()).count().collect()])
        return quality.curate(rows)

    monkeypatch.setattr(curation, "curate", resolve)
    curation.merge_readings(readings, str(tmp_path), "all")
    assert [sum(counts) for counts in dealt] == [12000, 6000]
    assert max(map(max, dealt)) <= 1000
    assert_same_rows(curation.curated_table(spark, str(tmp_path)).collect(), quality.curate(readings).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_observation_store_matches_duckdb(spark, scale):
    want = duck(data_dir(scale)).execute(curation.UPDATE_OBSERVATION_STORE_SQL).fetchall()
    assert_same_rows(curation.update_observation_store(spark, data_dir(scale)).collect(), want)


def test_deliveries_correct_each_other_in_order_of_their_names(spark, tmp_path):
    # Made-up deliveries: a correction, a repeated observation within a file, bad numbers, and another kind.
    first = [("incoming/temperature/1.csv", 1, "7;2001-05-01;06:00:00;1.5;G"), ("incoming/temperature/1.csv", 2, "7;2001-05-01;07:00:00;2.0"),
             ("incoming/temperature/1.csv", 3, "7;2001-05-01;07:00:00;2.5;"), ("incoming/temperature/1.csv", 4, "7;2001-05-01;08:00:00;5.")]
    second = [("incoming/temperature/2.csv", 1, "\ufeff7 ; 2001-05-01;06:00:00; -1.5 ;Y;more\r"), ("incoming/precipitation/2.csv", 1, "7;2001-05-01;06:00:00;0")]
    want = {("precipitation", "06:00:00", 0.0, None, 1), ("temperature", "06:00:00", -1.5, "Y", 1), ("temperature", "07:00:00", 2.5, None, 3)}
    deliveries = {"both": [first + second], "in turn": [first, second, first], "late": [second, first + second]}
    for name, files in deliveries.items():
        for lines in files:
            curation.load_deliveries(spark.createDataFrame(lines * 2, LINES), f"{tmp_path}/{name}")
        rows = lasting.current_rows(spark, f"{tmp_path}/{name}", curation.OBSERVATIONS).collect()
        assert {(r.kind, r.obs_time, r.value, r.quality, r.line_no) for r in rows} == want and len(rows) == 3, name
        rejected = spark.read.parquet(f"{tmp_path}/{name}/quarantine").collect()
        assert [(r.line_no, r.reason, r.line) for r in rejected] == [(4, "bad_number", first[3][2])], name
        assert spark.read.parquet(f"{tmp_path}/{name}/loaded").count() == 3


def test_loading_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([("incoming/temperature/1.csv", n, f"7;2001-05-0{n};06:00:00;{n}") for n in (1, 2, 3)], LINES)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(curation.lasting, "merge_batches", stop)
        curation.load_deliveries(lines, str(tmp_path))
    curation.load_deliveries(lines, str(tmp_path))
    assert lasting.current_rows(spark, str(tmp_path), curation.OBSERVATIONS).count() == 3
