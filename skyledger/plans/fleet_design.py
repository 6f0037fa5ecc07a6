"""Rules of the airline's early 30-table fleet design.

The early design (aircraft, cabins, parts, maintenance, monitoring, airports) declares constraints
that the current schema does not have: a text primary key (an aircraft's serial number), a composite
key (a component installed on an aircraft), a composite foreign key (monitoring readings point at an
installed component of that aircraft), employee levels 1-10, positive part life, unique
manufacturer serial numbers and unique three-letter airport codes. :func:`fleet_design_rules`
checks them on tables in that layout and reports violations as ``(table_name, rule_name, row_key)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.quality import check, not_null, union_all, unique, violations

#: Required (NOT NULL) columns of the early design, per table, that the rule set checks.
REQUIRED = {
    "Airplane": ["manufacturerserialnumber", "model", "manufacturer", "capacity"],
    "Employee": ["fname", "lname", "employeeLevel"],
    "UtilizedComponents": ["manufacturer", "installation_date"],
}


def composite_orphans(child: DataFrame, child_key: str, cols: list[str], parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Child rows whose composite reference (all columns non-NULL) has no parent row."""
    refs = child.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
    return refs.join(parents, cols, "left_anti").select(child_key)


def composite_key(df: DataFrame, table: str, rule: str, cols: list[str], key_text) -> DataFrame:
    """Rows whose composite key has a NULL part or repeats."""
    counted = df.groupBy(*cols).agg(F.count("*").alias("_n"))
    repeated = counted.where(F.col("_n") > 1).drop("_n")
    hits = df.join(repeated, cols, "left_semi").unionByName(df.where(F.greatest(*[F.col(c).isNull() for c in cols])))
    return violations(hits.withColumn("_key", key_text), table, rule, "_key")


def fleet_design_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the early design's distinctive rules on ``tables`` (keyed by table name)."""
    airplane = tables["Airplane"]
    employee = tables["Employee"]
    parts = tables["PartsLibrary"]
    used = tables["UtilizedComponents"]
    health = tables["HealthMonitoring"]
    airports = tables["AirportLocations"]
    pair = F.concat_ws("/", F.col("component_id").cast("string"), F.col("aircraft_id"))
    return union_all([
        unique(airplane, "Airplane", "serialnumber_key", "serialnumber", "serialnumber"),
        violations(airplane.where(F.col("serialnumber").isNull()).withColumn("_k", F.lit(None).cast("string")),
                   "Airplane", "serialnumber_key", "_k"),
        unique(airplane, "Airplane", "manufacturer_serial_unique", "manufacturerserialnumber", "serialnumber",
               nulls_collide=False),
        not_null(airplane, "Airplane", REQUIRED["Airplane"], "serialnumber"),
        check(employee, "Employee", "employee_level_check", F.col("employeeLevel").between(1, 10), "employeeID"),
        not_null(employee, "Employee", REQUIRED["Employee"], "employeeID"),
        check(parts, "PartsLibrary", "part_life_check", F.col("endlifehours") > 0, "component_id"),
        composite_key(used, "UtilizedComponents", "component_key", ["component_id", "aircraft_id"], pair),
        not_null(used.withColumn("_k", pair), "UtilizedComponents", REQUIRED["UtilizedComponents"], "_k"),
        violations(
            composite_orphans(health, "monitoring_id", ["partmonitor_id", "aircraft_id"], used,
                              ["component_id", "aircraft_id"]),
            "HealthMonitoring", "component_reference", "monitoring_id",
        ),
        unique(airports, "AirportLocations", "airport_code_unique", "airport_code", "airport_name", nulls_collide=False),
        check(airports, "AirportLocations", "airport_code_length", F.char_length("airport_code") <= 3, "airport_name"),
    ])
