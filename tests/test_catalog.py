"""Tables by name: descriptions, replacement, and finding them again from their folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import bag
from tablehistory.plans import fleet, fleet_gold
from tablehistory.sources.catalog import open_database, save_table

SCHEMA = "code string, at timestamp_ntz, parts array<struct<n:int,note:string>>, `odd name` decimal(10,2)"


def test_tables_keep_their_names_types_and_descriptions(spark, scratch):
    rows = [("a", dt.datetime(2025, 1, 1), [(1, "x")], None), (None, None, None, None)]
    df, note = spark.createDataFrame(rows, SCHEMA), "The owner's \\ \"código\"; ç"
    open_database(spark, "named", scratch)
    save_table(df, "named", "things", note, {"code": note})
    save_table(df, "named", "log", "A log", append=True)
    save_table(df.limit(1), "named", "log", "A log", append=True)
    # Another name over the same folder stands for a later application.
    open_database(spark, "named_again", scratch)
    later = spark.newSession()
    for database in ("named", "named_again"):
        found = later.table(f"{database}.things")
        assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in df.schema]
        assert bag(found.collect()) == bag(df.collect())
        assert later.catalog.getTable(f"{database}.things").description == note
        assert {c.name: c.description for c in later.catalog.listColumns(f"{database}.things")}["code"] == note
        assert later.table(f"{database}.log").count() == 3
    save_table(df.limit(0), "named", "things", note)
    assert spark.table("named.things").count() == 0


def test_run_summaries_and_progress_last(spark, testdata, scratch):
    folder = f"{testdata}/sf0.001"
    open_database(spark, "bookkeeping", scratch)
    first = fleet.summarised_runs(spark, folder, "bookkeeping")
    assert bag(first.collect()) == bag(fleet.summarised_runs(spark, folder).collect())
    assert fleet.summarised_runs(spark, folder, "bookkeeping").count() == first.count()
    marks = fleet.advanced_progress(spark, folder, "bookkeeping")
    assert bag(marks.collect()) == bag(fleet.advanced_progress(spark, folder).collect())
    moved = {r["model"]: r["last_date"] for r in fleet.advanced_progress(spark, folder, "bookkeeping").collect()}
    assert all(r["last_date"] is None or moved[r["model"]] >= r["last_date"] for r in marks.collect())


def test_dictionary_describes_every_column(spark, testdata, monkeypatch):
    jobs = {n: fleet.FLEET_MODELS[n] for n in ("silver_vehicle_latest", "gold_contract")}
    monkeypatch.setattr(fleet, "FLEET_MODELS", jobs)
    folder = f"{testdata}/odd"
    found = {(r["table_name"], r["column_name"]): r for r in fleet_gold.fleet_dictionary(spark, folder).collect()}
    for job in jobs.values():
        table = job(spark, folder)
        rows = table.count()
        for field in table.schema:
            r = found.pop((job.__name__, field.name))
            values = table.select(F.col(field.name).alias("v")).where("v is not null")
            assert (r["data_type"], r["row_count"]) == (field.dataType.simpleString(), rows)
            assert (r["null_count"], r["distinct_count"]) == (rows - values.count(), values.distinct().count())
            assert r["table_description"].strip() and r["column_description"].strip()
    assert not found
