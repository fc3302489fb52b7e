"""School questions over enrolment and exam marks.

Students join marks on admission number (all pairs: a re-sit or a repeated
row multiplies). A total is the sum of four subject marks, NULL when any
mark is missing or unreadable; the percentage is the total over four.

Two historical reports (section top scorers and class toppers) match the
winning totals back to *every* marks row in the school with that total, not
only to the group's own students. They are kept as they have always been
computed, and each has a ``*_within`` variant that lists the group's own
students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import group_max_rows, rank_within, ranks_by_counting
from ..session import new_output_dir
from ..sources import loaders
from ..sources.loaders import SUBJECTS
from ..sources.raw import RawTables
from .sql_text import STUDENT_MARKS

PASS_MARK = 50


def student_totals(marks_raw: DataFrame) -> DataFrame:
    """Total marks of every marks row, best first, NULL totals last."""
    return (
        loaders.marks(marks_raw)
        .select("admn_no", "total_marks")
        .orderBy(F.col("total_marks").desc_nulls_last())
    )


STUDENT_TOTALS_SQL = f"""WITH {STUDENT_MARKS}
SELECT admn_no, total_marks FROM marks_totals ORDER BY total_marks DESC NULLS LAST"""


def with_result(joined: DataFrame, threshold: float = PASS_MARK) -> DataFrame:
    """Adds 'Passed' / 'Fail' by average mark; a NULL average fails."""
    passed = F.col("percentage") >= F.lit(threshold)
    return joined.withColumn("result", F.when(passed, "Passed").otherwise("Fail"))


def pass_fail_by_section(
    students_raw: DataFrame, marks_raw: DataFrame, threshold: float = PASS_MARK
) -> DataFrame:
    """Joined results per class section and outcome, sorted by section."""
    joined = with_result(loaders.student_marks(students_raw, marks_raw), threshold)
    return pass_fail_counts(joined)


def pass_fail_counts(joined_with_result: DataFrame) -> DataFrame:
    return (
        joined_with_result.groupBy("class_section", "result")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("class_section")
    )


PASS_FAIL_BY_SECTION_SQL = f"""WITH {STUDENT_MARKS}
SELECT class_section, CASE WHEN percentage >= 50 THEN 'Passed' ELSE 'Fail' END AS result, count(*) AS count
FROM student_marks GROUP BY 1, 2 ORDER BY 1"""


def top_places(joined: DataFrame, key: str, k: int) -> DataFrame:
    """The first k non-NULL totals of each group, a repeated total taking several places.

    Filtering on the row number lets Spark keep only k rows per group on
    each partition before the shuffle.
    """
    rows = joined.filter(F.col("total_marks").isNotNull()).select(key, "total_marks")
    w = Window.partitionBy(key).orderBy(F.col("total_marks").desc())
    return rows.withColumn("_place", F.row_number().over(w)).filter(F.col("_place") <= k)


def section_top_scorers(students_raw: DataFrame, marks_raw: DataFrame, k: int = 3) -> DataFrame:
    """Each section's k highest totals, matched to every marks row in the school with that total.

    A total filling m places that r marks rows hold gives m x r rows.
    """
    joined = loaders.student_marks(students_raw, marks_raw)
    return _section_top_scorers(joined, loaders.marks(marks_raw), k)


def _section_top_scorers(joined: DataFrame, marks: DataFrame, k: int) -> DataFrame:
    places = top_places(joined, "class_section", k).select(
        "class_section", F.col("total_marks").alias("marks")
    )
    holders = marks.select("admn_no", F.col("total_marks").alias("marks"), "percentage")
    return (
        places.join(holders, "marks", "inner")
        .select("admn_no", "class_section", "marks", "percentage")
        .orderBy(F.col("class_section").asc(), F.col("marks").desc())
    )


SECTION_TOP_SCORERS_SQL = f"""WITH {STUDENT_MARKS},
places AS (
  SELECT class_section, total_marks FROM (
    SELECT class_section, total_marks,
           row_number() OVER (PARTITION BY class_section ORDER BY total_marks DESC) AS place
    FROM student_marks WHERE total_marks IS NOT NULL) WHERE place <= 3
)
SELECT m.admn_no, p.class_section, p.total_marks AS marks, m.percentage
FROM places p JOIN marks_totals m ON m.total_marks = p.total_marks
ORDER BY p.class_section, p.total_marks DESC"""


def section_top_scorers_within(
    students_raw: DataFrame, marks_raw: DataFrame, k: int = 3
) -> DataFrame:
    """Each section's top scorers ranked among its own students, ties kept."""
    joined = loaders.student_marks(students_raw, marks_raw).filter(F.col("total_marks").isNotNull())
    ranked = rank_within(joined, ["class_section"], F.col("total_marks").desc(), k)
    return ranked.select("admn_no", "class_section", F.col("total_marks").alias("marks"), "percentage")


SECTION_TOP_SCORERS_WITHIN_SQL = f"""WITH {STUDENT_MARKS}
SELECT admn_no, class_section, total_marks AS marks, percentage FROM (
  SELECT *, rank() OVER (PARTITION BY class_section ORDER BY total_marks DESC) AS r
  FROM student_marks WHERE total_marks IS NOT NULL) WHERE r <= 3"""


def class_toppers(students_raw: DataFrame, marks_raw: DataFrame) -> DataFrame:
    """Each class's highest total, matched to every marks row in the school with it."""
    joined = loaders.student_marks(students_raw, marks_raw)
    return _class_toppers(joined, loaders.marks(marks_raw))


def _class_toppers(joined: DataFrame, marks: DataFrame) -> DataFrame:
    best = joined.groupBy("class").agg(F.max("total_marks").alias("total_marks"))
    best = best.filter(F.col("total_marks").isNotNull())
    holders = marks.select("admn_no", "total_marks", "percentage")
    return (
        best.join(holders, "total_marks", "inner")
        .select("admn_no", "class", "total_marks", "percentage")
        .orderBy("class")
    )


CLASS_TOPPERS_SQL = f"""WITH {STUDENT_MARKS},
best AS (SELECT class, max(total_marks) AS total_marks FROM student_marks GROUP BY class)
SELECT m.admn_no, b.class, b.total_marks, m.percentage
FROM best b JOIN marks_totals m ON m.total_marks = b.total_marks
ORDER BY b.class"""


def class_toppers_within(students_raw: DataFrame, marks_raw: DataFrame) -> DataFrame:
    """The joined rows holding their own class's highest total, ties kept."""
    joined = loaders.student_marks(students_raw, marks_raw).select(
        "admn_no", "class", "total_marks", "percentage"
    )
    return group_max_rows(joined, ["class"], "total_marks").select(
        "admn_no", "class", "total_marks", "percentage"
    )


CLASS_TOPPERS_WITHIN_SQL = f"""WITH {STUDENT_MARKS},
best AS (SELECT class, max(total_marks) AS best FROM student_marks GROUP BY class)
SELECT s.admn_no, s.class, s.total_marks, s.percentage
FROM student_marks s JOIN best b ON s.class IS NOT DISTINCT FROM b.class AND s.total_marks = b.best"""


def class_pass_rate(
    students_raw: DataFrame, marks_raw: DataFrame, threshold: float = PASS_MARK
) -> DataFrame:
    """Share of joined results that pass, per class."""
    joined = with_result(loaders.student_marks(students_raw, marks_raw), threshold)
    per_class = joined.groupBy("class").agg(
        F.count(F.lit(1)).alias("results"),
        F.count(F.when(F.col("result") == "Passed", 1)).alias("passed"),
    )
    return per_class.withColumn(
        "pass_rate", F.col("passed").cast("double") / F.col("results").cast("double")
    )


CLASS_PASS_RATE_SQL = f"""WITH {STUDENT_MARKS}
SELECT class, count(*) AS results, count(*) FILTER (WHERE percentage >= 50) AS passed,
       CAST(count(*) FILTER (WHERE percentage >= 50) AS DOUBLE) / count(*) AS pass_rate
FROM student_marks GROUP BY class"""


def subject_averages_by_section(students_raw: DataFrame, marks_raw: DataFrame) -> DataFrame:
    """Results and average mark of each subject per class section."""
    joined = loaders.student_marks(students_raw, marks_raw)
    return joined.groupBy("class_section").agg(
        F.count(F.lit(1)).alias("results"),
        *(F.avg(s).alias(f"avg_{s}") for s in SUBJECTS),
    )


SUBJECT_AVERAGES_BY_SECTION_SQL = f"""WITH {STUDENT_MARKS}
SELECT class_section, count(*) AS results, avg(english) AS avg_english, avg(hindi) AS avg_hindi,
       avg(math) AS avg_math, avg(computers) AS avg_computers
FROM student_marks GROUP BY class_section"""


def student_rank_in_class(students_raw: DataFrame, marks_raw: DataFrame) -> DataFrame:
    """rank and dense_rank of every joined row within its class by total.

    Ranks come from counting rows per distinct (class, total), so a class
    holding most of the school is never sorted row by row in one task.
    """
    joined = loaders.student_marks(students_raw, marks_raw).select("admn_no", "class", "total_marks")
    return ranks_by_counting(joined, ["class"], "total_marks").select(
        "admn_no", "class", "total_marks", "rank", "dense_rank"
    )


STUDENT_RANK_IN_CLASS_SQL = f"""WITH {STUDENT_MARKS}
SELECT admn_no, class, total_marks,
       CAST(rank() OVER (PARTITION BY class ORDER BY total_marks DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY class ORDER BY total_marks DESC) AS INTEGER) AS dense_rank
FROM student_marks WHERE total_marks IS NOT NULL"""


def students_without_marks(students_raw: DataFrame, marks_raw: DataFrame) -> DataFrame:
    """Enrolled students with no marks row."""
    graded = marks_raw.select("admn_no").distinct()
    return students_raw.join(graded, "admn_no", "left_anti").select("admn_no", "class", "section")


STUDENTS_WITHOUT_MARKS_SQL = """SELECT admn_no, class, section FROM students s
WHERE NOT EXISTS (SELECT 1 FROM marks m WHERE m.admn_no = s.admn_no)"""


def marks_without_students(marks_raw: DataFrame, students_raw: DataFrame) -> DataFrame:
    """Marks rows that belong to no enrolled student, unchanged."""
    enrolled = students_raw.select("admn_no").distinct()
    return marks_raw.join(enrolled, "admn_no", "left_anti").select("admn_no", *SUBJECTS)


MARKS_WITHOUT_STUDENTS_SQL = """SELECT admn_no, english, hindi, math, computers FROM marks m
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.admn_no = m.admn_no)"""


def subject_toppers_by_class(students_raw: DataFrame, marks_raw: DataFrame) -> DataFrame:
    """Per class and subject, the joined rows with the highest mark, ties kept.

    The four subjects are unpivoted into rows first, so one aggregation and
    one join serve all of them.
    """
    joined = loaders.student_marks(students_raw, marks_raw)
    long = joined.unpivot(["admn_no", "class"], list(SUBJECTS), "subject", "mark")
    return group_max_rows(long, ["class", "subject"], "mark").select(
        "class", "subject", "admn_no", "mark"
    )


SUBJECT_TOPPERS_BY_CLASS_SQL = f"""WITH {STUDENT_MARKS},
long AS (
  SELECT class, 'english' AS subject, admn_no, english AS mark FROM student_marks
  UNION ALL SELECT class, 'hindi', admn_no, hindi FROM student_marks
  UNION ALL SELECT class, 'math', admn_no, math FROM student_marks
  UNION ALL SELECT class, 'computers', admn_no, computers FROM student_marks
), best AS (SELECT class, subject, max(mark) AS best FROM long GROUP BY 1, 2)
SELECT l.class, l.subject, l.admn_no, l.mark FROM long l
JOIN best b ON l.class IS NOT DISTINCT FROM b.class AND l.subject = b.subject AND l.mark = b.best"""


# ---------------------------------------------------------------------------
# The school program as one job


SCHOOL_REPORTS = ("student_totals", "pass_fail_by_section", "section_top_scorers", "class_toppers")


def write_school_reports(
    spark: SparkSession, students_raw: DataFrame, marks_raw: DataFrame, out_dir: str, k: int = 3
) -> dict[str, str]:
    """Writes the four school reports from one shared student-marks join.

    The typed marks and their join with enrolment are written once as
    tables in ``out_dir`` (cutting the lineage), and every report reads them
    instead of re-reading and re-joining the raw files.
    """
    marks_path = f"{out_dir}/_typed_marks"
    joined_path = f"{out_dir}/_student_marks"
    loaders.marks(marks_raw).write.mode("errorifexists").parquet(marks_path)
    marks = spark.read.parquet(marks_path)
    students = loaders.students(students_raw)
    with_result(students.join(marks, "admn_no", "inner")).write.mode("errorifexists").parquet(
        joined_path
    )
    joined = spark.read.parquet(joined_path)
    reports = {
        "student_totals": marks.select("admn_no", "total_marks").orderBy(
            F.col("total_marks").desc_nulls_last()
        ),
        "pass_fail_by_section": pass_fail_counts(joined),
        "section_top_scorers": _section_top_scorers(joined, marks, k),
        "class_toppers": _class_toppers(joined, marks),
    }
    paths = {}
    for name, df in reports.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


# ---------------------------------------------------------------------------
# Jobs


def run_student_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_totals(RawTables(spark, tables_dir).marks)


def run_pass_fail_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return pass_fail_by_section(t.students, t.marks)


def run_section_top_scorers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return section_top_scorers(t.students, t.marks, k)


def run_section_top_scorers_within(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return section_top_scorers_within(t.students, t.marks, k)


def run_class_toppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return class_toppers(t.students, t.marks)


def run_class_toppers_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return class_toppers_within(t.students, t.marks)


def run_class_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return class_pass_rate(t.students, t.marks)


def run_subject_averages_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return subject_averages_by_section(t.students, t.marks)


def run_student_rank_in_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return student_rank_in_class(t.students, t.marks)


def run_students_without_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return students_without_marks(t.students, t.marks)


def run_marks_without_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return marks_without_students(t.marks, t.students)


def run_subject_toppers_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return subject_toppers_by_class(t.students, t.marks)


def run_school_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all four school reports; returns the pass and fail counts."""
    t = RawTables(spark, tables_dir)
    paths = write_school_reports(spark, t.students, t.marks, new_output_dir(spark, "school_reports"))
    return spark.read.parquet(paths["pass_fail_by_section"]).orderBy("class_section")
