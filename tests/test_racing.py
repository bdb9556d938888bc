"""Racing lake: queries against expected-result SQL, and the laws of incremental loads."""

from __future__ import annotations

import threading
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import racing as r
from lakeloom.session import stored
from tests.sql_check import assert_matches, spark_rows

CASES = [
    (r.circuits_job, r.PROCESSED_CIRCUITS_SQL),
    (r.races_job, r.PROCESSED_RACES_SQL),
    (r.drivers_job, r.PROCESSED_DRIVERS_SQL),
    (r.results_full_job, r.FIRST_RESULTS_DELIVERY_SQL),
    (r.results_append_job, r.ALL_RESULTS_DELIVERIES_SQL),
    (r.results_incremental_job, r.LATEST_RESULTS_PER_RACE_SQL),
    (r.race_results_job, r.RACE_RESULTS_SQL),
    (r.driver_standings_job, r.DRIVER_STANDINGS_SQL),
    (r.team_standings_job, r.TEAM_STANDINGS_SQL),
    (r.normalized_results_job, r.NORMALIZED_RESULTS_SQL),
    (r.redelivered_results_job, r.REDELIVERED_RESULTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, odd, query, sql):
    assert_matches(query(spark, odd), odd, sql)


def test_dominant_with_low_threshold(spark, small):
    # With the default thresholds small tables have no qualifying driver, so use 1.
    sql = r.DOMINANT_DRIVERS_ALL_SEASONS_SQL.replace(">= 50", ">= 1")
    assert_matches(r.dominant_drivers_job(spark, small, min_races=1), small, sql)
    sql = r.DOMINANT_TEAMS_ALL_SEASONS_SQL.replace(">= 100", ">= 2")
    assert_matches(r.dominant_teams_job(spark, small, min_races=2), small, sql)


def test_incremental_equals_full_and_is_rerunnable(spark, small):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    counts_once = spark_rows(r.incremental_load(spark, small, lake=lake))
    again = spark_rows(r.incremental_load(spark, small, lake=lake))
    assert counts_once == again
    full = spark_rows(r.full_load(spark, small))
    assert counts_once == full
    assert_matches(lake.race_results(), small, r.RACE_RESULTS_WITH_KEYS_SQL)
    assert_matches(lake.driver_standings(), small, r.DRIVER_STANDINGS_SQL)
    assert_matches(lake.team_standings(), small, r.TEAM_STANDINGS_SQL)


def test_resume_after_stop_and_reapply_change_nothing(spark, small):
    raw = spark.read.parquet(f"{small}/results.parquet")
    dates = r.delivery_dates(spark, raw)
    assert len(dates) >= 2
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    r.run_incremental(lake, spark, small, cutoff=dates[0])
    first = spark_rows(lake.results())
    lake.apply_results_delivery(raw, dates[0])
    assert spark_rows(lake.results()) == first
    r.run_incremental(lake, spark, small, cutoff=None)
    assert_matches(lake.results(), small, r.LATEST_RESULTS_PER_RACE_SQL)
    assert_matches(lake.lap_times(), small, r.LATEST_LAP_TIMES_PER_RACE_SQL)


def test_corrected_redelivery_replaces_only_its_race(spark):
    # Made-up deliveries: race 1 and 2 first, then race 2 corrected.
    cols = r.RESULTS_SCHEMA + ", file_date string"
    base = dict(number=1, grid=1, positionText="1", positionOrder=1, laps=1, time="\\N", milliseconds=None,
                fastestLap=None, rank=None, fastestLapTime="\\N", fastestLapSpeed=None, statusId="1")

    def row(result_id, race, driver, position, points, fd):
        values = dict(base, resultId=result_id, raceId=race, driverId=driver, constructorId=1,
                      position=position, points=points, file_date=fd)
        return tuple(values[c.split()[0]] for c in cols.split(", "))

    raw = spark.createDataFrame(
        [row(1, 1, 1, 1, 10.0, "2024-01-01"), row(2, 1, 2, 2, 5.0, "2024-01-01"),
         row(3, 2, 1, 1, 10.0, "2024-01-01"), row(3, 2, 1, 2, 5.0, "2024-01-08")],
        cols,
    )
    lake = r.RacingLake.fresh(spark)
    for d in ["2024-01-01", "2024-01-08"]:
        lake.apply_results_delivery(raw, d)
    got = {(x.result_id, x.position, str(x.file_date)) for x in lake.results().collect()}
    assert got == {(1, 1, "2024-01-01"), (2, 2, "2024-01-01"), (3, 2, "2024-01-08")}
    changed = {x.result_id: x.changed for x in r.redelivered_results(raw).collect()}
    assert changed == {3: True}


    late = r.RacingLake.fresh(spark)
    for d in ["2024-01-08", "2024-01-01"]:  # the older delivery arrives last and keeps the correction
        late.apply_results_delivery(raw, d)
    assert {(x.result_id, x.position, str(x.file_date)) for x in late.results().collect()} == {(3, 2, "2024-01-08")} | {
        (1, 1, "2024-01-01"), (2, 2, "2024-01-01")}


def test_race_moved_to_another_season_leaves_the_old_one(spark, small):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    r.full_load(spark, small, lake=lake)
    before = lake.race_results().count()
    race = lake.race_results().first()
    races = spark.read.parquet(f"{small}/races.parquet")
    moved = races.withColumn("year", F.when(F.col("raceId") == race.race_id, race.race_year + 1).otherwise(F.col("year")).cast("int"))
    raw = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in ("circuits", "constructors", "drivers")}
    lake.load_dimensions(raw | {"races": moved}, "2024-12-30")
    lake.refresh_presentation(lake.results().where(F.col("race_id") == race.race_id))
    assert lake.race_results().count() == before
    assert {x.race_year for x in lake.race_results().where(F.col("race_id") == race.race_id).collect()} == {race.race_year + 1}


def test_season_that_loses_its_only_race_has_no_standings(spark, small):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    r.full_load(spark, small, lake=lake)
    by_season = lake.race_results().groupBy("race_year").agg(F.count_distinct("race_id").alias("races"), F.min("race_id").alias("race_id"))
    only = by_season.where("races = 1").orderBy("race_year").first()
    others = spark_rows(lake.driver_standings().where(F.col("race_year") != only.race_year))
    races = spark.read.parquet(f"{small}/races.parquet")
    moved = races.withColumn("year", F.when(F.col("raceId") == only.race_id, 2050).otherwise(F.col("year")).cast("int"))
    raw = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in ("circuits", "constructors", "drivers")}
    lake.load_dimensions(raw | {"races": moved}, "2024-12-30")
    lake.refresh_presentation(lake.results().where(F.col("race_id") == only.race_id))
    for standings in (lake.driver_standings(), lake.team_standings()):
        seasons = {x.race_year for x in standings.select("race_year").distinct().collect()}
        assert 2050 in seasons and only.race_year not in seasons
    assert spark_rows(lake.driver_standings().where("race_year <> 2050")) == others


def _spoil_other_races(df, kept):
    """Make the files of all partitions but those where ``kept`` holds unreadable; the content is made up for the test."""
    kept_files = {unquote(x[0]) for x in df.where(kept).select(F.input_file_name()).distinct().collect()}
    files = {unquote(x[0]) for x in df.select(F.input_file_name()).distinct().collect()} - kept_files
    assert files and kept_files
    for file in files:
        with open(urlsplit(file).path, "w") as f:
            f.write("not a Parquet file")


@pytest.mark.parametrize("table", ["results", "lap_times"])
def test_delivery_reads_only_the_races_it_holds(spark, small, table):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    raw = spark.read.parquet(f"{small}/{table}.parquet")
    load, apply, read = {
        "results": (lake.load_results_full, lake.apply_results_delivery, lake.results),
        "lap_times": (lake.load_lap_times_full, lake.apply_lap_times_delivery, lake.lap_times),
    }[table]
    first = raw.agg(F.min("raceId")).first()[0]
    # A made-up second race, so that one is delivered again and one is not.
    both = raw.where(F.col("raceId") == first)
    both = both.unionByName(both.withColumn("raceId", F.lit(first + 100_000)))
    load(both)
    expected = spark_rows(read().where(F.col("race_id") == first).drop("file_date"))
    _spoil_other_races(read(), F.col("race_id") == first)
    apply(both.where(F.col("raceId") == first).withColumn("file_date", F.lit("2030-01-01")), "2030-01-01")
    assert spark_rows(read().where(F.col("race_id") == first).drop("file_date")) == expected


def test_refresh_reads_only_the_seasons_of_the_delivery(spark, small):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    r.full_load(spark, small, lake=lake)
    standings = [spark_rows(lake.driver_standings()), spark_rows(lake.team_standings())]
    race = lake.race_results().first()
    delivered = stored(lake.results().where(F.col("race_id") == race.race_id), "delivered")
    _spoil_other_races(lake.race_results(), F.col("race_year") == race.race_year)
    lake.refresh_presentation(delivered)
    assert [spark_rows(lake.driver_standings()), spark_rows(lake.team_standings())] == standings


def test_race_delivered_again_without_known_drivers_leaves_race_results(spark, small):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    r.full_load(spark, small, lake=lake)
    race = lake.race_results().first()
    others = spark_rows(lake.race_results().where(F.col("race_id") != race.race_id))
    delivered = stored(lake.results().where(F.col("race_id") == race.race_id), "delivered")
    lake.refresh_presentation(delivered.withColumn("driver_id", F.lit(-1).cast("bigint")))  # a made-up driver
    assert spark_rows(lake.race_results()) == others


def test_small_races_are_written_by_several_tasks(spark, small):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    # Made-up races: the results of one race under many ids.
    raw = spark.read.parquet(f"{small}/results.parquet").limit(5).drop("raceId").crossJoin(spark.range(40).withColumnRenamed("id", "raceId"))
    lake.load_results_full(raw)
    tasks = lake.results().select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct().count()
    assert tasks > 1 and lake.results().count() == 200


def _neighbouring_races(spark, small, table):
    """Made-up races: the rows of one race under the ids 0 to 159."""
    raw = spark.read.parquet(f"{small}/{table}.parquet")
    one = raw.where(F.col("raceId") == raw.agg(F.min("raceId")).first()[0]).drop("raceId").limit(3)
    return one.crossJoin(spark.range(160).withColumnRenamed("id", "raceId"))


@pytest.mark.parametrize("table", ["results", "lap_times"])
def test_neighbouring_races_share_files_and_are_replaced_alone(spark, small, table):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    apply, read = {
        "results": (lake.apply_results_delivery, lake.results),
        "lap_times": (lake.apply_lap_times_delivery, lake.lap_times),
    }[table]
    raw = _neighbouring_races(spark, small, table).withColumn("file_date", F.lit("2030-01-01"))
    apply(raw, "2030-01-01")
    assert read().select(F.input_file_name()).distinct().count() <= 20
    others = spark_rows(read().where("race_id <> 5"))
    apply(raw.where("raceId = 5").limit(1).withColumn("file_date", F.lit("2030-01-08")), "2030-01-08")
    assert spark_rows(read().where("race_id <> 5")) == others
    assert [str(x.file_date) for x in read().where("race_id = 5").collect()] == ["2030-01-08"]


def test_race_results_of_neighbouring_races_share_files(spark, small):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    races = spark.read.parquet(f"{small}/races.parquet").limit(1).drop("raceId").crossJoin(spark.range(160).withColumnRenamed("id", "raceId"))
    raw = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in ("circuits", "constructors", "drivers")}
    lake.load_dimensions(raw | {"races": races}, "2030-01-01")
    lake.load_results_full(_neighbouring_races(spark, small, "results"))
    lake.build_presentation()
    assert lake.race_results().select(F.input_file_name()).distinct().count() <= 20
    standings, others = spark_rows(lake.team_standings()), spark_rows(lake.race_results().where("race_id <> 5"))
    lake.refresh_presentation(stored(lake.results().where("race_id = 5"), "delivered"))
    assert spark_rows(lake.team_standings()) == standings
    assert spark_rows(lake.race_results().where("race_id <> 5")) == others


def test_resumes_under_a_catalog_that_does_not_know_the_tables(spark, small):
    dates = r.delivery_dates(spark, spark.read.parquet(f"{small}/results.parquet"))
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    r.incremental_load(spark, small, cutoff=dates[0], lake=lake)
    resumed = r.RacingLake(spark, lake.root, clock=r.ENTRY_CLOCK, namespace=f"{lake.namespace}_resumed")
    counts = {x.table_name: x.row_count for x in r.incremental_load(spark, small, lake=resumed).collect()}
    assert_matches(resumed.race_results(), small, r.RACE_RESULTS_WITH_KEYS_SQL)
    assert_matches(resumed.driver_standings(), small, r.DRIVER_STANDINGS_SQL)
    for table in ("race_results", "driver_standings"):
        assert spark.table(f"{resumed.namespace}_presentation.{table}").count() == counts[table]


def _meeting(monkeypatch, names):
    """Let each of the named lake steps begin only once all of them have been called."""
    everyone = threading.Barrier(len(names), timeout=120)
    for name in names:
        step = getattr(r.RacingLake, name)
        monkeypatch.setattr(r.RacingLake, name, lambda *args, step=step: (everyone.wait(), step(*args))[1])


def test_presentation_is_refreshed_while_lap_times_are_written(spark, small, monkeypatch):
    dates = r.delivery_dates(spark, spark.read.parquet(f"{small}/results.parquet"))
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    r.run_incremental(lake, spark, small, cutoff=dates[0])
    _meeting(monkeypatch, ["apply_lap_times_delivery", "refresh_presentation"])
    r.run_incremental(lake, spark, small, cutoff=dates[1])
    up_to = {n: spark.read.parquet(f"{small}/{n}.parquet").where(F.col("file_date") <= dates[1]) for n in ("results", "lap_times")}
    assert lake.results().count() == r.latest_per_race(up_to["results"]).count()
    assert lake.lap_times().count() == r.latest_per_race(up_to["lap_times"]).count()


def test_standings_are_refreshed_side_by_side(spark, small, monkeypatch):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    r.full_load(spark, small, lake=lake)
    standings = [spark_rows(lake.driver_standings()), spark_rows(lake.team_standings())]
    both, refresh = threading.Barrier(2, timeout=120), r.refresh_affected
    monkeypatch.setattr(r, "refresh_affected", lambda *args: (both.wait(), refresh(*args))[1])
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    lake.refresh_presentation(lake.results().where(F.col("race_id") == lake.race_results().first().race_id))
    assert [spark_rows(lake.driver_standings()), spark_rows(lake.team_standings())] == standings
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_standings_rank_ties_and_wins(spark):
    # Made-up race rows: equal points, different wins; a null position never wins.
    rows = spark.createDataFrame(
        [(2020, "A", "x", "T1", 10.0, 1), (2020, "B", "x", "T2", 10.0, 2), (2020, "B", "x", "T2", 0.0, None),
         (2020, "C", "x", "T3", 5.0, 1), (2020, "D", "x", "T4", 5.0, 1)],
        "race_year int, driver_name string, driver_nationality string, team string, points float, position int",
    )
    ranks = {x.driver_name: (x.wins, x.rank) for x in r.driver_standings(rows).collect()}
    assert ranks == {"A": (1, 1), "B": (0, 2), "C": (1, 3), "D": (1, 3)}


def test_race_timestamp_rejects_bad_times(spark):
    df = spark.createDataFrame(
        [("2024-01-05", "13:00:00"), ("2024-01-05", "\\N"), ("2024-01-05", "25:00:00"), (None, "10:00:00")],
        "d string, t string",
    ).select(r.race_timestamp(F.col("d").cast("date"), F.col("t")).alias("ts"))
    got = [x.ts for x in df.collect()]
    assert got[0] is not None and got[1:] == [None, None, None]


def test_full_load_registers_layer_tables(spark, small):
    lake = r.RacingLake.fresh(spark, clock=r.ENTRY_CLOCK)
    counts = {x.table_name: x.row_count for x in r.full_load(spark, small, lake=lake).collect()}
    ns = lake.namespace
    assert spark.table(f"{ns}_presentation.race_results").count() == counts["race_results"]
    assert spark.table(f"{ns}_processed.results").count() == counts["results"]
    assert spark.table(f"{ns}_raw.results").count() == spark.read.parquet(f"{small}/results.parquet").count()


def test_raw_delivery_files_through_declared_schemas(spark, scratch):
    # Made-up delivery files: CSV with headers, JSON Lines with \N in number and text fields.
    with open(f"{scratch}/circuits.csv", "w") as f:
        f.write("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n1,ring,Ring,Town,Land,1.5,2.5,,http://x\n")
    with open(f"{scratch}/races.csv", "w") as f:
        f.write("raceId,year,round,circuitId,name,date,time,url\n10,2021,1,1,GP,2021-03-28,15:00:00,u\n"
                "11,1960,2,1,Old GP,1960-05-01,\\N,u\n")
    with open(f"{scratch}/constructors.json", "w") as f:
        f.write('{"constructorId": 5, "constructorRef": "t", "name": "Team", "nationality": "X", "url": "u"}\n')
    with open(f"{scratch}/drivers.json", "w") as f:
        f.write('{"driverId": 7, "driverRef": "d", "number": "\\\\N", "code": "DRV", '
                '"name": {"forename": "Ana", "surname": "Paz"}, "dob": "1990-01-01", "nationality": "X", "url": "u"}\n')
    with open(f"{scratch}/results.json", "w") as f:
        f.write('{"resultId": 1, "raceId": 10, "driverId": 7, "constructorId": 5, "number": 3, "grid": 2, '
                '"position": 1, "positionText": "1", "positionOrder": 1, "points": 25, "laps": 56, '
                '"time": "1:30:00.000", "milliseconds": 5400000, "fastestLap": 40, "rank": 1, '
                '"fastestLapTime": "1:31.000", "fastestLapSpeed": "200.5", "statusId": 1}\n'
                '{"resultId": 2, "raceId": 11, "driverId": 7, "constructorId": 5, "number": 3, "grid": 0, '
                '"position": "\\\\N", "positionText": "R", "positionOrder": 2, "points": 0, "laps": 3, '
                '"time": "\\\\N", "milliseconds": "\\\\N", "fastestLap": "\\\\N", "rank": "\\\\N", '
                '"fastestLapTime": "\\\\N", "fastestLapSpeed": "\\\\N", "statusId": 5}\n')
    circuits = r.ingest_circuits(r.read_circuits_file(spark, f"{scratch}/circuits.csv"), "files", "2021-03-29")
    races = r.ingest_races(r.read_races_file(spark, f"{scratch}/races.csv"))
    teams = r.ingest_constructors(r.read_constructors_file(spark, f"{scratch}/constructors.json"), "files", "2021-03-29")
    drivers = r.ingest_drivers(r.read_drivers_file(spark, f"{scratch}/drivers.json"), "files", "2021-03-29")
    results = r.ingest_results(r.read_results_file(spark, f"{scratch}/results.json"), "files", "2021-03-29")
    assert circuits.first().altitude is None and drivers.first().number is None
    out = {x.race_name: x for x in r.race_results(results, races, circuits, drivers, teams).collect()}
    assert out["GP"].driver_name == "Ana Paz" and out["GP"].race_date is not None and out["GP"].position == 1
    assert out["Old GP"].race_date is None and out["Old GP"].position is None and out["Old GP"].race_time == "\\N"


def test_dominance_over_a_span_of_seasons(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.01")
    got = r.dominant_teams_job(spark, folder, from_year=1960, to_year=2011, min_races=1)
    sql = r.DOMINANT_TEAMS_ALL_SEASONS_SQL.replace(
        "FROM nr GROUP BY team_name HAVING COUNT(*) >= 100",
        "FROM nr WHERE race_year BETWEEN 1960 AND 2011 GROUP BY team_name HAVING COUNT(*) >= 1",
    )
    assert sql != r.DOMINANT_TEAMS_ALL_SEASONS_SQL
    assert_matches(got, folder, sql)
