"""Workforce questions over staff and departments.

Salaries are kept as text (the historical "greatest salary" compares text,
so '9000' beats '12000') and also read as numbers. An employee belongs to
the area of every department row with the same dept_id; areas are compared
trimmed and lower-cased except where a job asks for an exact area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import normalized_label
from ..operators.ranking import rank_within
from ..sources import loaders
from ..sources.raw import RawTables
from .sql_text import AREA_EMPLOYEES, TYPED_EMPLOYEES

# Salary quantiles are computed with this many buckets of relative accuracy:
# a returned value is within 1/10000 of the rank asked for.
QUANTILE_ACCURACY = 10000


def employees_in_area(employees_raw: DataFrame, departments_raw: DataFrame, area: str) -> DataFrame:
    """Staff rows of the departments whose area equals ``area`` exactly."""
    depts = departments_raw.filter(F.col("area") == F.lit(area)).select("dept_id")
    return loaders.employees(employees_raw).join(depts, "dept_id", "left_semi")


def max_salary_in_area(
    employees_raw: DataFrame, departments_raw: DataFrame, area: str = "Eastmoor"
) -> DataFrame:
    """Greatest salary *text* in the area's departments (one row, NULL if none)."""
    staff = employees_in_area(employees_raw, departments_raw, area)
    return staff.agg(F.max("salary").alias("max_salary"))


MAX_SALARY_IN_AREA_SQL = """SELECT max(e.salary) AS max_salary FROM employees e
WHERE e.dept_id IN (SELECT dept_id FROM departments WHERE area = 'Eastmoor')"""


def max_salary_in_area_numeric(
    employees_raw: DataFrame, departments_raw: DataFrame, area: str = "Eastmoor"
) -> DataFrame:
    """Greatest salary as a number in the area's departments (one row)."""
    staff = employees_in_area(employees_raw, departments_raw, area)
    return staff.agg(F.max("salary_value").alias("max_salary"))


MAX_SALARY_IN_AREA_NUMERIC_SQL = f"""WITH {TYPED_EMPLOYEES}
SELECT max(salary_value) AS max_salary FROM typed_employees
WHERE dept_id IN (SELECT dept_id FROM departments WHERE area = 'Eastmoor')"""


def area_employees(employees_raw: DataFrame, departments_raw: DataFrame) -> DataFrame:
    """(area key, employee) pairs: one per employee row and department row that match."""
    areas = departments_raw.select(
        "dept_id", normalized_label("area").alias("area")
    ).filter(F.col("area").isNotNull())
    return loaders.employees(employees_raw).join(areas, "dept_id", "inner")


def max_salary_by_area(employees_raw: DataFrame, departments_raw: DataFrame) -> DataFrame:
    """Per area: greatest salary as text and as a number, and distinct staff."""
    return area_employees(employees_raw, departments_raw).groupBy("area").agg(
        F.max("salary").alias("max_salary_text"),
        F.max("salary_value").alias("max_salary_value"),
        F.countDistinct("emp_id").alias("employees"),
    )


MAX_SALARY_BY_AREA_SQL = f"""WITH {AREA_EMPLOYEES}
SELECT area, max(salary) AS max_salary_text, max(salary_value) AS max_salary_value,
       count(DISTINCT emp_id) AS employees
FROM area_employees GROUP BY area"""


def salary_summary_by_department(employees_raw: DataFrame) -> DataFrame:
    """Headcount and min / average / max numeric salary per department."""
    # Rows sharing an emp_id are identical copies; distinct keeps one.
    staff = loaders.employees(employees_raw.select("emp_id", "dept_id", "salary").distinct())
    return staff.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("salary_value").alias("paid"),
        F.min("salary_value").alias("min_salary"),
        F.avg("salary_value").alias("avg_salary"),
        F.max("salary_value").alias("max_salary"),
    )


SALARY_SUMMARY_BY_DEPARTMENT_SQL = f"""WITH {TYPED_EMPLOYEES},
staff AS (SELECT emp_id, any_value(dept_id) AS dept_id, any_value(salary_value) AS salary_value
          FROM typed_employees GROUP BY emp_id)
SELECT dept_id, count(*) AS headcount, count(salary_value) AS paid, min(salary_value) AS min_salary,
       avg(salary_value) AS avg_salary, max(salary_value) AS max_salary
FROM staff GROUP BY dept_id"""


def employees_without_department(employees_raw: DataFrame, departments_raw: DataFrame) -> DataFrame:
    """Staff rows whose dept_id names no department."""
    known = departments_raw.select("dept_id").distinct()
    return employees_raw.join(known, "dept_id", "left_anti").select("emp_id", "dept_id", "salary")


EMPLOYEES_WITHOUT_DEPARTMENT_SQL = """SELECT emp_id, dept_id, salary FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id)"""


def headcount_by_area(employees_raw: DataFrame, departments_raw: DataFrame) -> DataFrame:
    """Departments and distinct employees per area key."""
    areas = departments_raw.select(
        "dept_id", normalized_label("area").alias("area")
    ).filter(F.col("area").isNotNull())
    depts = areas.groupBy("area").agg(F.countDistinct("dept_id").alias("departments"))
    staff = area_employees(employees_raw, departments_raw).groupBy("area").agg(
        F.countDistinct("emp_id").alias("employees")
    )
    return depts.join(staff, "area", "left").select(
        "area", "departments", F.coalesce(F.col("employees"), F.lit(0)).alias("employees")
    )


HEADCOUNT_BY_AREA_SQL = f"""WITH {AREA_EMPLOYEES},
depts AS (SELECT lower(trim(area)) AS area, count(DISTINCT dept_id) AS departments FROM departments
          WHERE area IS NOT NULL GROUP BY 1),
staff AS (SELECT area, count(DISTINCT emp_id) AS employees FROM area_employees GROUP BY area)
SELECT d.area, d.departments, coalesce(s.employees, 0) AS employees
FROM depts d LEFT JOIN staff s ON d.area = s.area"""


def conflicting_department_areas(departments_raw: DataFrame) -> DataFrame:
    """Department IDs listed under more than one area key, for correction.

    Areas are compared trimmed and lower-cased, so 'Eastmoor ' and
    'eastmoor' agree; a NULL area counts as a listing without an area.
    """
    areas = departments_raw.select("dept_id", normalized_label("area").alias("area"))
    per_id = areas.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("area").alias("areas"),
        F.min("area").alias("first_area"),
        F.max("area").alias("last_area"),
    )
    return per_id.filter(F.col("areas") > 1)


CONFLICTING_DEPARTMENT_AREAS_SQL = """SELECT dept_id, count(*) AS listings, count(DISTINCT lower(trim(area))) AS areas,
       min(lower(trim(area))) AS first_area, max(lower(trim(area))) AS last_area
FROM departments GROUP BY dept_id HAVING count(DISTINCT lower(trim(area))) > 1"""


def paid_area_staff(employees_raw: DataFrame, departments_raw: DataFrame) -> DataFrame:
    """Distinct (area, employee, numeric salary) with a salary that parses."""
    return (
        area_employees(employees_raw, departments_raw)
        .filter(F.col("salary_value").isNotNull())
        .select("area", "emp_id", "salary_value")
        .distinct()
    )


def top_earners_per_area(
    employees_raw: DataFrame, departments_raw: DataFrame, k: int = 3
) -> DataFrame:
    """The k best-paid employees of each area by numeric salary, ties kept."""
    staff = paid_area_staff(employees_raw, departments_raw)
    return rank_within(staff, ["area"], F.col("salary_value").desc(), k).select(
        "area", "emp_id", "salary_value", "rank"
    )


TOP_EARNERS_PER_AREA_SQL = f"""WITH {AREA_EMPLOYEES},
staff AS (SELECT DISTINCT area, emp_id, salary_value FROM area_employees WHERE salary_value IS NOT NULL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY salary_value DESC) AS INTEGER) AS rank
           FROM staff)
SELECT area, emp_id, salary_value, rank FROM ranked WHERE rank <= 3"""


def approx_salary_quantiles_by_area(
    employees_raw: DataFrame, departments_raw: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th-percentile numeric salary per area.

    Each area is summarised by a mergeable quantile sketch built partially
    on every partition, so no area's salaries are ever gathered in one place.
    """
    staff = paid_area_staff(employees_raw, departments_raw)
    q = F.percentile_approx("salary_value", [0.5, 0.9], accuracy)
    return staff.groupBy("area").agg(q.alias("q")).select(
        "area",
        F.col("q")[0].alias("median_salary"),
        F.col("q")[1].alias("p90_salary"),
    )


# ---------------------------------------------------------------------------
# Jobs


def run_max_salary_in_area(spark: SparkSession, tables_dir: str, area: str = "Eastmoor") -> DataFrame:
    t = RawTables(spark, tables_dir)
    return max_salary_in_area(t.employees, t.departments, area)


def run_max_salary_in_area_numeric(
    spark: SparkSession, tables_dir: str, area: str = "Eastmoor"
) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return max_salary_in_area_numeric(t.employees, t.departments, area)


def run_max_salary_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return max_salary_by_area(t.employees, t.departments)


def run_salary_summary_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_summary_by_department(RawTables(spark, tables_dir).employees)


def run_employees_without_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return employees_without_department(t.employees, t.departments)


def run_conflicting_department_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_department_areas(RawTables(spark, tables_dir).departments)


def run_headcount_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return headcount_by_area(t.employees, t.departments)


def run_top_earners_per_area(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return top_earners_per_area(t.employees, t.departments, k)


def run_approx_salary_quantiles_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return approx_salary_quantiles_by_area(t.employees, t.departments)
