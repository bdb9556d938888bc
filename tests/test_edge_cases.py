"""Edge cases of file formats and cleaning steps, on small invented inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeloom.plans import activity, labour, matches, products, racing, rates
from lakeloom.sinks.loads import overwrite_partitions
from lakeloom.sources.files import list_files


def test_pit_stop_duration_as_number_or_text(spark, scratch):
    # Made-up multi-line JSON array: one duration is a number, one is text.
    os.makedirs(f"{scratch}/d/pit_stops")
    with open(f"{scratch}/d/pit_stops/part-0.json", "w") as f:
        f.write('[\n {"raceId": 1, "driverId": 2, "stop": 1, "lap": 10, "time": "14:00:00", '
                '"duration": 22.5, "milliseconds": 22500},\n'
                ' {"raceId": 1, "driverId": 3, "stop": "1", "lap": 11, "time": "14:01:00", '
                '"duration": "1:02.3", "milliseconds": 62300}\n]\n')
    rows = racing.read_pit_stops(spark, f"{scratch}/d/pit_stops").orderBy("driverId").collect()
    assert [(r.stop, r.duration) for r in rows] == [("1", "22.5"), ("1", "1:02.3")]


def test_empty_delivery_changes_nothing(spark, scratch):
    table = f"{scratch}/t"
    overwrite_partitions(spark.createDataFrame([(1, "a")], "race_id int, v string"), table, ["race_id"])
    overwrite_partitions(spark.createDataFrame([], "race_id int, v string"), table, ["race_id"])
    assert [tuple(r) for r in spark.read.parquet(table).select("race_id", "v").collect()] == [(1, "a")]


def test_malformed_product_messages_decode_to_nulls(spark):
    # Made-up message values: valid, malformed JSON, quoted numbers with separators, junk numbers.
    staged = spark.createDataFrame(
        [('{"BrandName": "B", "SellingPrice": "2,499.00", "Rating": "4.5", "Reviews": "12"}',),
         ("{not json",),
         ('{"BrandName": "C", "SellingPrice": "n/a", "Rating": "", "Reviews": "1.5"}',)],
        "value string",
    ).withColumn("value", F.col("value").cast("binary"))
    out = products.decode(staged).collect()
    assert (out[0].BrandName, float(out[0].SellingPrice), out[0].Rating, out[0].Reviews) == ("B", 2499.0, 4.5, 12)
    assert all(v is None for v in out[1])
    assert (out[2].BrandName, out[2].SellingPrice, out[2].Rating, out[2].Reviews) == ("C", None, None, None)


def test_season_files_with_quoted_commas_and_abandoned_matches(spark, scratch):
    # Made-up season files: drifting headers, a quoted comma and an abandoned match.
    os.makedirs(f"{scratch}/src")
    with open(f"{scratch}/src/season 2008.csv", "w") as f:
        f.write('Match ID,Date,Venue,Team1,Team2,First Innings Score,Match Winner,Margin\n'
                '1,18-Apr-08,"Stadium, North",A,B,222,A,140\n2,19-Apr-08,East,C,D,,,\n')
    with open(f"{scratch}/src/season 2009.csv", "w") as f:
        f.write("date ,match_id,veneu,team 1,team 2,first innings,winner,margin\n05-05-2009,3,West,A,C,150,C,5\n")
    manifest = spark.createDataFrame([("season 2008.csv",), ("season 2009.csv",), ("season 2010.csv",), ("season 2009.csv",)], "file_name string")
    out = {r.match_id: r for r in matches.load_matches(spark, manifest, f"{scratch}/src", f"{scratch}/out").collect()}
    assert out[1].venue == "Stadium, North" and str(out[1].match_date) == "2008-04-18"
    assert out[2].match_winner is None and out[2].margin is None and out[2].first_innings_score is None
    assert str(out[3].match_date) == "2009-05-05" and out[3].venue == "West" and out[3].source_file == "season 2009.csv"
    assert [r[0] for r in spark.read.parquet(f"{scratch}/out/missing_files").collect()] == ["season 2010.csv"]
    records = matches.team_season_records(spark, manifest, f"{scratch}/src").collect()
    assert {(r.season_file[7:11], r.team): (r.played, r.won, r.lost, r.no_result) for r in records} == {
        ("2008", "A"): (1, 1, 0, 0), ("2008", "B"): (1, 0, 1, 0), ("2008", "C"): (1, 0, 0, 1), ("2008", "D"): (1, 0, 0, 1),
        ("2009", "A"): (1, 0, 1, 0), ("2009", "C"): (1, 1, 0, 0)}


def test_labour_mart_cleaning_steps(spark):
    cols = ", ".join(f"`{c}` string" for c in labour.RAW_COLUMNS)
    # Made-up labour rows: an all-null row, a zero labour force, a missing text field.
    raw = spark.createDataFrame(
        [tuple([None] * 14),
         ("1", "2020", "May", "Ohio", "0", "0", "0", None, None, "Male", "bachelor's", "1/5/20", "State", "High"),
         ("2", "2020", "May", None, "100", "90", "10", None, "Retail", "Female", "SOME COLLEGE", "12/31/2020",
          "State", "High")],
        cols,
    )
    bands = spark.createDataFrame(
        [("Bachelor's Degree", "80000 - 120000"), ("College", "70000")],
        "Education_Level string, Expected_Salary_Range_in_USD string",
    )
    out = {r.Line_Number: r for r in labour.unemployment_mart(raw, bands).collect()}
    assert set(out) == {1, 2}
    assert out[1].UnEmployed_Rate_Percentage is None and out[1].Industry == "unknown"
    assert (out[1].Min_Salary_USD, out[1].Max_Salary_USD) == (80000, 120000)
    assert str(out[1].Date_Inserted) == "2020-01-05" and str(out[2].Date_Inserted) == "2020-12-31"
    assert out[2].State == "unknown" and (out[2].Min_Salary_USD, out[2].Max_Salary_USD) == (70000, None)
    assert abs(out[2].UnEmployed_Rate_Percentage - 10.0) < 1e-6
    assert (out[1].dense_rank, out[2].dense_rank) == (1, 2)


def test_rates_from_pairs_file_insert_only_unseen_days(spark, scratch):
    import datetime as dt


    # Made-up pairs file and payloads: a base's own currency and NZD are absent.
    with open(f"{scratch}/pairs.csv", "w") as f:
        f.write("base;with_pairs\nEUR;USD NZD JPY GBP CAD\nUSD;EUR NZD JPY GBP CAD\n")
    pairs = rates.read_pairs(spark, f"{scratch}/pairs.csv")
    day = dt.date(2024, 1, 1)
    payloads = spark.createDataFrame(
        [("EUR", day, {"USD": 1.1, "EUR": 1.0, "XXX": 9.0}), ("USD", day, {"EUR": 0.9, "GBP": 0.8})],
        "base string, last_update date, rates map<string,double>",
    )
    out = {r.base: r for r in rates.load_rates(spark, payloads, pairs, f"{scratch}/lake").collect()}
    assert (out["EUR"].usd, out["EUR"].eur, out["EUR"].nzd) == (1.1, 0.0, 0.0)
    assert (out["USD"].eur, out["USD"].gbp, out["USD"].usd) == (0.9, 0.8, 0.0)
    again = rates.load_rates(spark, payloads, pairs, f"{scratch}/lake")
    assert again.count() == 2


def test_rate_payloads_fetched_from_file_urls(spark, scratch):
    import json

    from lakeloom.sources.http import fetch_payloads

    # Made-up payload files, one per base currency, plus a URL that does not exist.
    urls = []
    for base, values in [("EUR", {"USD": 1.1, "GBP": 0.8}), ("USD", {"EUR": 0.9})]:
        path = f"{scratch}/{base}.json"
        with open(path, "w") as f:
            json.dump({"base": base, "date": "2024-01-02", "rates": values}, f)
        urls.append((f"file://{path}",))
    urls.append((f"file://{scratch}/missing.json",))
    fetched = fetch_payloads(spark.createDataFrame(urls, "url string"), concurrency=2)
    parsed = rates.parse_payloads(fetched.where("error IS NULL"))
    pairs = spark.createDataFrame([("EUR", "USD GBP"), ("USD", "EUR")], "base string, with_pairs string")
    out = {r.base: r for r in rates.flatten_rates(parsed, pairs).collect()}
    assert (out["EUR"].usd, out["EUR"].gbp, out["USD"].eur) == (1.1, 0.8, 0.9)
    assert fetched.where("error IS NOT NULL").count() == 1


def test_report_is_one_sorted_csv_file_with_header(spark, scratch):
    import csv
    import datetime as dt
    import glob

    from lakeloom.plans import epidemic

    rows = [(f"C{i % 7}", dt.date(2024, 1, 1 + i % 9), float(i)) for i in range(200)]
    report = spark.createDataFrame(rows, "country string, reported_date date, v double").repartition(8)
    stored = epidemic.publish(report, f"{scratch}/daily", [F.desc("reported_date"), F.asc("country"), F.asc("v")], "daily.csv")
    files = glob.glob(f"{scratch}/daily/csv/daily.csv")
    assert len(files) == 1 and stored.count() == 200
    with open(files[0]) as f:
        lines = list(csv.reader(f))
    assert lines[0] == ["country", "reported_date", "v"]
    keys = [(r[1], r[0], float(r[2])) for r in lines[1:]]
    assert keys == sorted(keys, key=lambda k: (-dt.date.fromisoformat(k[0]).toordinal(), k[1], k[2]))


def test_states_that_differ_only_in_case_are_one(spark, scratch):
    # Made-up rows: one state in three spellings of its case, and one with an accent.
    rows = [("Léon", 10, 1), ("LÉON", 20, 1), ("léon", None, 2), ("Leon", 5, 5), (None, 1, 1)]
    frame = spark.createDataFrame(rows, "State string, Labor_Force int, Unemployed int").withColumns({
        c.replace(" ", "_"): F.lit(None).cast("int") for c in labour.RAW_COLUMNS if c not in ("State", "Labor Force", "Unemployed")})
    frame.write.parquet(f"{scratch}/labour_force.parquet")
    out = {r.state: (r.records, r.labor_force, r.unemployed) for r in labour.unemployment_by_state_job(spark, scratch).collect()}
    assert out == {"léon": (3, 30, 4), "leon": (1, 5, 5), None: (1, 1, 1)}


def test_arrivals_are_loaded_once_and_archived_with_their_exact_text(spark, scratch):
    # Made-up hourly files: a blank field, a quoted empty one and one that reads like a null marker.
    head = "Nombre,Apellido,Edad,Ciudad,Trabajo,Telefono,Fecha\n"
    days = {"2024-01-01": {"2024-01-01-0.csv": f'{head}a,"",30,,\\N,1,x\n', "2024-01-01-5.csv": f"{head}b,B,31,Madrid,J,2,y\nb,B,31,Madrid,J,2,y\n"},
            "2024-01-02": {"2024-01-02-0.csv": f"{head}c,C,32,Bilbao,J,3,z\n"}}
    os.makedirs(f"{scratch}/landing")
    for day, files in days.items():
        for name, text in files.items():
            with open(f"{scratch}/landing/{name}", "w") as f:
                f.write(text)
        for _ in range(2):  # a second run finds nothing new
            activity.load_arrivals(spark, f"{scratch}/landing", f"{scratch}/lake", day)
    report = [(str(r.load_date), r.files, r.new_rows, r.total_rows) for r in activity.load_report(spark, f"{scratch}/lake").orderBy("load_date").collect()]
    assert report == [("2024-01-01", 2, 3, 3), ("2024-01-02", 1, 1, 4)]
    archived = {name: os.path.join(at, name) for at, _, names in os.walk(f"{scratch}/lake/archive") for name in names if name.endswith(".csv")}
    assert "2024-01-01-0.csv" in archived and set(archived) | set(os.listdir(f"{scratch}/landing")) >= {n for f in days.values() for n in f}
    assert not set(archived) & set(os.listdir(f"{scratch}/landing"))
    with open(archived["2024-01-01-0.csv"]) as f:
        assert f.read() == days["2024-01-01"]["2024-01-01-0.csv"]
    first = spark.read.parquet(f"{scratch}/lake/daily_bronze").where("nombre = 'a'").first()
    assert (first.apellido, first.ciudad, first.trabajo, first.dia) == ("", None, "\\N", 1)
    routed = activity.ingest(spark, f"{scratch}/lake/archive", f"{scratch}/routed").where("nombre = 'a'").first()
    assert (routed.apellido, routed.ciudad, routed.trabajo) == ("", None, "\\N")


def test_later_product_loads_decode_only_new_messages(spark, scratch):
    rows = spark.createDataFrame([("B", "1,200.00"), ("C", "x")], "BrandName string, SellingPrice string")
    products.to_messages(rows, "BrandName", "products").write.parquet(f"{scratch}/topic/a")
    assert products.ingest(spark, f"{scratch}/topic/*", f"{scratch}/lake").count() == 2
    first = set(list_files(spark, f"{scratch}/lake/products", "*.parquet"))
    products.to_messages(rows.limit(1), "BrandName", "products").write.parquet(f"{scratch}/topic/b")
    assert products.ingest(spark, f"{scratch}/topic/*", f"{scratch}/lake").count() == 3
    later = set(list_files(spark, f"{scratch}/lake/products", "*.parquet"))
    assert first < later and all("batch_id=1" in path for path in later - first)


def test_bodies_that_do_not_parse_are_kept_apart(spark):
    bodies = spark.createDataFrame([('{"base": "EUR", "date": "2024-01-01", "rates": {}}',), ('{"base": "EUR"}',), ("junk",), (None,)], "body string")
    assert rates.parse_payloads(bodies).count() == 1
    assert sorted(r.body or "" for r in rates.rejected_payloads(bodies).collect()) == ["", "junk", '{"base": "EUR"}']
