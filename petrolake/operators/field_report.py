"""The monthly management report per oil field."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.functions.exprs import is_active
from petrolake.operators.production import plan_vs_actual


def field_monthly_report(
    wells: DataFrame, production: DataFrame, targets: DataFrame, pumps: DataFrame, failures: DataFrame
) -> DataFrame:
    """Producing wells, oil, plan attainment and pump failures per month and field, with a total per month.

    Every source is first reduced to one row per well and month, so a field
    that holds most wells only brings small rows to the final grouping. A well
    belongs to one field, which is why the fields of a month add up to its total.
    """
    fields = wells.select("well_id", "field_name")

    def monthly(rows: DataFrame, date: str) -> DataFrame:
        return rows.filter(F.col(date).isNotNull()).withColumn("month", F.trunc(date, "month"))

    active = is_active("oil_ton")
    produced = monthly(production, "date").groupBy("month", "well_id").agg(
        F.max(F.when(active, 1).otherwise(0)).alias("producing_wells"),
        F.sum(F.when(active, F.col("oil_ton"))).alias("oil_ton"),
    )
    complete = F.col("planned_oil_ton").isNotNull() & F.col("actual_oil_ton").isNotNull()
    planned = monthly(plan_vs_actual(targets, production), "date").groupBy("month", "well_id").agg(
        F.sum(F.when(complete, F.col("planned_oil_ton"))).alias("planned"),
        F.sum(F.when(complete, F.col("actual_oil_ton"))).alias("actual"),
    )
    failed = (
        monthly(failures, "failure_date").select("month", "pump_id", "failure_date").distinct()
        .join(pumps.select("pump_id", "well_id"), "pump_id")
        .groupBy("month", "well_id").agg(F.count(F.lit(1)).alias("pump_failures"))
    )
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [produced, planned, failed])
    month, field = F.col("month"), F.col("field_name")
    return (
        facts.join(fields, "well_id")
        .groupingSets([[month, field], [month]], month, field)
        .agg(
            F.when(F.grouping("field_name") == 1, "total").otherwise("field").alias("level"),
            F.coalesce(F.sum("producing_wells"), F.lit(0)).alias("producing_wells"),
            F.coalesce(F.sum("oil_ton"), F.lit(0)).cast("decimal(20,2)").alias("oil_ton"),
            F.try_divide(F.sum("actual").cast("double") * 100, F.sum("planned").cast("double")).alias("plan_attainment_pct"),
            F.coalesce(F.sum("pump_failures"), F.lit(0)).alias("pump_failures"),
        )
        .select("month", "level", "field_name", "producing_wells", "oil_ton", "plan_attainment_pct", "pump_failures")
    )


# Equivalent SQL (DuckDB dialect), straight from the rows of each source.
FIELD_MONTHLY_REPORT_SQL = """
WITH well_days AS (
  SELECT t.well_id, t.date, max(t.daily_oil_ton) AS planned,
         (SELECT sum(p.oil_ton) FROM production p WHERE p.well_id = t.well_id AND p.date = t.date) AS actual
  FROM well_targets t WHERE t.well_id IS NOT NULL AND t.date IS NOT NULL GROUP BY ALL
), facts AS (
  SELECT date, well_id, CASE WHEN oil_ton > 0 THEN well_id END AS producer,
         CASE WHEN oil_ton > 0 THEN oil_ton END AS oil, NULL AS planned, NULL AS actual, NULL AS failure
  FROM production WHERE date IS NOT NULL
  UNION ALL
  SELECT date, well_id, NULL, NULL, CASE WHEN actual IS NOT NULL THEN planned END,
         CASE WHEN planned IS NOT NULL THEN actual END, NULL FROM well_days
  UNION ALL
  SELECT f.failure_date, p.well_id, NULL, NULL, NULL, NULL, f.pump_id || ' ' || f.failure_date
  FROM pump_failures f JOIN pumps p ON p.pump_id = f.pump_id WHERE f.failure_date IS NOT NULL
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CASE WHEN grouping(field_name) = 1 THEN 'total' ELSE 'field' END AS level,
       field_name, count(DISTINCT producer) AS producing_wells, CAST(coalesce(sum(oil), 0) AS DECIMAL(20,2)) AS oil_ton,
       100 * CAST(sum(actual) AS DOUBLE) / nullif(CAST(sum(planned) AS DOUBLE), 0) AS plan_attainment_pct,
       count(DISTINCT failure) AS pump_failures
FROM facts JOIN wells USING (well_id)
GROUP BY GROUPING SETS ((date_trunc('month', date), field_name), (date_trunc('month', date)))
"""
