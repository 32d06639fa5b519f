"""The whole gold layer from the feeds: built, checked, and shown to readers only as a complete state.

The two dimensions and the daily fact are staged first.  The fleet's data checks then run on the staged tables,
and only if no blocking check fails do readers see them.  All three are one table, ``gold_layer``, with a
struct for each; their own names are views over its name.  So replacing that one name replaces all three at once.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehistory.operators import checks
from tablehistory.plans import fleet
from tablehistory.plans.fleet_gold import contract_versions, recorded_run, vehicle_days
from tablehistory.plans.gold import moved_mark
from tablehistory.sources import schemas
from tablehistory.sources.catalog import open_database, quoted, save_table, text_literal
from tablehistory.sources.tables import fresh_folder

log = logging.getLogger(__name__)

LAYER = "gold_layer"
#: Tables of the layer and what each holds.
GOLD_TABLES = {
    "dim_vehicle": "Vehicle versions with their surrogate keys",
    "dim_fleet_contract": schemas.TABLE_DESCRIPTIONS["gold_fleet_contract"],
    "fact_vehicle_daily_snapshot": schemas.TABLE_DESCRIPTIONS["gold_vehicle_day"],
}
LAYER_CHECKS = fleet.FLEET_CHECKS | {"history_integrity_check": fleet.history_integrity_check}
#: Checks that read a feed instead of the gold tables.
FEED_CHECKS = ("one_active_record",)


def name_gold_tables(spark: SparkSession, database: str) -> None:
    """Give the tables of the published layer their names; each follows ``gold_layer`` from then on."""
    for field in spark.table(f"{database}.{LAYER}").schema:
        if field.name in GOLD_TABLES:
            columns = ", ".join(
                f"{quoted(c.name)} COMMENT {text_literal(schemas.COLUMN_DESCRIPTIONS.get(c.name, ''))}" for c in field.dataType
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(field.name)} ({columns}) COMMENT {text_literal(GOLD_TABLES[field.name])} AS "
                f"SELECT {quoted(field.name)}.* FROM {quoted(database)}.{LAYER} WHERE table_name = {text_literal(field.name)}"
            )


def open_gold_layer(spark: SparkSession, database: str, folder: str) -> None:
    """Find the layer that an earlier application published under ``folder``."""
    open_database(spark, database, folder)
    if spark.catalog.tableExists(f"{database}.{LAYER}"):
        name_gold_tables(spark, database)


def gold_layer(
    spark: SparkSession, folder: str, database: str | None = None, blocking: Iterable[str] = (), exec_date: str = fleet.EXEC_DATE_OF_RUN, until=None
) -> DataFrame:
    """Build the gold layer in a catalog database, check it and publish it; returns a row per check.

    A failed check named in ``blocking`` raises, and readers keep the earlier tables.  The rows that violate a
    check are kept as ``violations_<check>``.  The run log gets a record per gold table and one for the checks, and
    the progress marks of the gold tables move to ``exec_date`` once they are published.  The silver histories are
    kept in the database too, so a later run applies only new loads to them; ``until`` leaves out later ones.
    """
    database = database or fleet.new_database(spark, LAYER)
    stage, run_id = fresh_folder(spark, "gold_stage"), uuid.uuid4().hex[:18]
    options = {"database": database, "until": until}
    staged = lambda name: fleet.table(spark, stage, name)
    build = {
        "dim_vehicle": lambda: fleet.vehicle_dimension(spark, folder, **options),
        "dim_fleet_contract": lambda: contract_versions(spark, folder, staged("dim_vehicle"), **options),
        "fact_vehicle_daily_snapshot": lambda: vehicle_days(spark, folder, staged("dim_vehicle"), until),
    }
    for name in GOLD_TABLES:
        with recorded_run(spark, database, run_id, "gold", name):
            build[name]().write.parquet(f"{stage}/{name}.parquet")

    with recorded_run(spark, database, run_id, "test", "gold_checks"):
        violations = {
            name: save_table(check(spark, folder if name in FEED_CHECKS else stage), database, f"violations_{name}", f"Rows that violate {name}")
            for name, check in LAYER_CHECKS.items()
        }
        report = save_table(checks.check_report(violations, blocking), database, "check_report", schemas.TABLE_DESCRIPTIONS["check_report"])
        checks.enforce(report.collect(), warn=log.warning)

    layer = None
    for name in GOLD_TABLES:
        rows = staged(name)
        part = rows.select(F.lit(name).alias("table_name"), F.struct(*rows.columns).alias(name))
        layer = part if layer is None else layer.unionByName(part, allowMissingColumns=True)
    save_table(layer, database, LAYER, schemas.TABLE_DESCRIPTIONS[LAYER])
    name_gold_tables(spark, database)

    known = spark.catalog.tableExists(f"{database}.progress_marks")
    progress = spark.table(f"{database}.progress_marks") if known else spark.createDataFrame([], schemas.PROGRESS)
    for name in GOLD_TABLES:
        progress = moved_mark(progress, name, date.fromisoformat(exec_date))
    save_table(progress, database, "progress_marks", schemas.TABLE_DESCRIPTIONS["progress_marks"])
    return report.drop("stops_job")
