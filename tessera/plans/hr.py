"""HR database: typed tables, current salaries, rankings and salary-history merges.

Salary rows are pre-aggregated per employee before they meet the employee
table, so the join sees at most one row per employee from each side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import top_n
from tessera.operators.cleaning import distinct_rows
from tessera.session import scratch_path
from tessera.sources.tables import read_table, table_path

CURRENT_END = "9999-01-01"

EMPLOYEES_DDL = ("employee_id BIGINT, birthday DATE, first_name STRING, family_name STRING, "
                 "gender STRING, work_day DATE")
SALARIES_DDL = "employee_id BIGINT, salary INT, start_date DATE, end_date DATE"


def load_hr_tables(spark: SparkSession, base: str, database: str, location: str) -> DataFrame:
    """Create a database with typed employee and salary tables, append the files, list the tables.

    Tables are external parquet tables under ``location``; the input files are
    read with the declared schema and appended with ``insertInto``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/{database}.db'")
    for name, ddl in (("employees", EMPLOYEES_DDL), ("salaries", SALARIES_DDL)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet "
                  f"LOCATION '{location}/{name}'")
        src = spark.read.schema(ddl).parquet(table_path(base, name))
        src.select(*[c.split()[0] for c in ddl.split(", ")]).write.insertInto(f"{database}.{name}")
    return spark.sql(f"SHOW TABLES IN {database}")


def employees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def salaries(spark: SparkSession, base: str) -> DataFrame:
    """Salary history with exact repeated rows kept once."""
    return distinct_rows(read_table(spark, base, "salaries"))


def current_salaries(sal: DataFrame) -> DataFrame:
    """Per employee, the salary of the current row with the latest start (ties: highest salary)."""
    cur = sal.where(F.col("end_date") == F.lit(CURRENT_END).cast("date"))
    return cur.groupBy("employee_id").agg(
        F.max(F.struct("start_date", "salary")).getField("salary").alias("current_salary"))


def employee_current_from(emp: DataFrame, sal: DataFrame) -> DataFrame:
    return emp.join(current_salaries(sal), "employee_id", "left").select(
        "employee_id", "first_name", "family_name", "gender", "work_day", "current_salary")


def employee_current(spark: SparkSession, base: str) -> DataFrame:
    """Load the typed tables into a run-specific database, then list employees with current salary."""
    db = f"hr_{uuid.uuid4().hex[:8]}"
    load_hr_tables(spark, base, db, scratch_path(spark, "hr-tables"))
    emp = spark.table(f"{db}.employees")
    sal = distinct_rows(spark.table(f"{db}.salaries"))
    return employee_current_from(emp, sal)


def top_current_salaries(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    cur = employees(spark, base).join(current_salaries(salaries(spark, base)), "employee_id")
    ranked = top_n(cur, n, [F.col("current_salary").desc(), F.col("employee_id").asc()])
    return ranked.select("rank", "employee_id", "first_name", "family_name", "current_salary")


def hired_in_year(spark: SparkSession, base: str, year: int = 1990) -> DataFrame:
    """Employees whose work_day falls in ``year`` (a range predicate the scan can push down)."""
    first, last = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    return (employees(spark, base).where((F.col("work_day") >= first) & (F.col("work_day") <= last))
            .select("employee_id", "first_name", "family_name", "work_day"))


def average_salary(spark: SparkSession, base: str) -> DataFrame:
    per = salaries(spark, base).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("periods"), F.avg(F.col("salary").cast("double")).alias("avg_salary"))
    return employees(spark, base).join(per, "employee_id").select(
        "employee_id", "first_name", "family_name", "periods", "avg_salary")


def salary_by_gender(spark: SparkSession, base: str) -> DataFrame:
    cur = employees(spark, base).join(current_salaries(salaries(spark, base)), "employee_id")
    s = F.col("current_salary")
    return cur.groupBy("gender").agg(
        F.count(F.lit(1)).alias("employees"), F.avg(s.cast("double")).alias("mean"),
        F.min(s).alias("min"), F.max(s).alias("max"), F.stddev_samp(s.cast("double")).alias("stddev"))


def upsert(history: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changes`` replace history rows with the same key; new keys are inserted.

    History rows whose key is in the change batch are removed by an anti-join;
    when the batch is small the planner broadcasts it, otherwise both sides
    shuffle once on the key.
    """
    cols = history.columns
    kept = history.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*cols))


def merge_salary_changes(history: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Merge a salary change batch into the history, write the result and return it as stored."""
    merged = upsert(distinct_rows(history), changes, ["employee_id", "start_date"])
    merged.select("employee_id", "start_date", "salary", "end_date").write.mode("overwrite").parquet(out_dir)
    return history.sparkSession.read.parquet(out_dir)


# --- the same results in SQL, run by the tests in DuckDB -----------------------

_CUR = """
WITH s AS (SELECT DISTINCT * FROM salaries),
cur AS (SELECT employee_id, arg_max(salary, (start_date, salary)) AS current_salary
        FROM s WHERE end_date = DATE '9999-01-01' GROUP BY employee_id) """

HR_EMPLOYEE_CURRENT_SQL = _CUR + """
SELECT e.employee_id, first_name, family_name, gender, work_day, current_salary
FROM employees e LEFT JOIN cur USING (employee_id)"""
HR_TOP_CURRENT_SALARIES_SQL = _CUR + """
SELECT CAST(row_number() OVER (ORDER BY current_salary DESC, employee_id) AS INTEGER) AS rank,
       employee_id, first_name, family_name, current_salary
FROM employees JOIN cur USING (employee_id)
ORDER BY current_salary DESC, employee_id LIMIT 10"""
HR_HIRED_IN_YEAR_SQL = """
SELECT employee_id, first_name, family_name, work_day FROM employees WHERE year(work_day) = 1990"""
HR_AVERAGE_SALARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM salaries)
SELECT employee_id, first_name, family_name, count(*) AS periods, avg(salary) AS avg_salary
FROM employees JOIN s USING (employee_id) GROUP BY ALL"""
HR_SALARY_BY_GENDER_SQL = _CUR + """
SELECT gender, count(*) AS employees, avg(current_salary) AS mean, min(current_salary) AS min,
       max(current_salary) AS max, stddev_samp(current_salary) AS stddev
FROM employees JOIN cur USING (employee_id) GROUP BY gender"""
