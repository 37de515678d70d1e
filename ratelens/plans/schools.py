"""School reports over ``school``, ``teacher`` and ``student``.

Names are first name, a space and last name, with a null part counting as ''.
Ranks are descending with gaps unless stated; null order values rank first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.scores import as_date, completed_years, round_ratio
from ratelens.functions.text import person_name
from ratelens.operators.audits import audit_table, union_all
from ratelens.operators.ranking import assign_ids, bucketed_running_sum, group_total, rank_by_value
from ratelens.sources.tables import read_table

DEFAULT_AS_OF = _dt.date(2025, 6, 1)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def students_per_school_df(school: DataFrame, student: DataFrame) -> DataFrame:
    """Students per school name (namesakes merge); empty schools give 0."""
    per_school = (student.where(F.col("school_id").isNotNull())
                  .groupBy("school_id").agg(F.count(F.lit(1)).alias("n")))
    return (school.join(per_school, "school_id", "left")
            .groupBy("school_name")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("student_count"))
            .orderBy(F.col("student_count").desc()))


def high_paying_departments_df(teacher: DataFrame, threshold: float = 55000) -> DataFrame:
    """Departments whose unrounded mean salary exceeds ``threshold``."""
    cents = (F.col("salary") * 100).cast("bigint")
    agg = (teacher.where(F.col("salary").isNotNull()).groupBy("department")
           .agg(F.sum(cents).alias("_cents"), F.count(F.lit(1)).alias("_n")))
    limit = F.lit(int(round(threshold * 100))).cast("decimal(38,0)")
    return (agg.where(F.col("_cents").cast("decimal(38,0)") > limit * F.col("_n"))
            .select("department", round_ratio(F.col("_cents"), F.col("_n") * 100, 2, "decimal(16,2)")
                    .alias("avg_salary"))
            .orderBy(F.col("avg_salary").desc()))


def _teachers_at_schools(teacher: DataFrame, school: DataFrame) -> DataFrame:
    return teacher.join(school.select("school_id", "school_name"), "school_id").withColumn(
        "teacher_name", person_name("first_name", "last_name"))


def teacher_salary_rank_df(teacher: DataFrame, school: DataFrame) -> DataFrame:
    """Salary rank within the school, highest first, null salaries first."""
    t = _teachers_at_schools(teacher, school)
    return (rank_by_value(t, ["school_id"], "salary", "salary_rank", descending=True, nulls_first=True)
            .select("teacher_name", "school_name", "salary", "salary_rank")
            .orderBy("school_name", "salary_rank"))


def student_seniority_df(student: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Completed years since enrollment as text such as '3 years'."""
    years = completed_years("enrollment_date", as_date(as_of))
    return (student.select(
        F.concat("first_name", F.lit(" "), "last_name").alias("student_name"),
        "enrollment_date", years.alias("_years"))
        .select("student_name", "enrollment_date",
                F.concat(F.col("_years").cast("string"), F.lit(" years")).alias("seniority"), "_years")
        .orderBy(F.col("_years").desc_nulls_last()).drop("_years"))


def student_grade_rank_df(student: DataFrame, school: DataFrame) -> DataFrame:
    """Grade rank within the school, highest first, null grades first. Grades
    come from a small set, so the rank is computed over a school's distinct
    grades, whatever the school's size."""
    s = (student.join(school.select("school_id", "school_name"), "school_id")
         .select("school_id", "school_name", person_name("first_name", "last_name").alias("full_name"),
                 "grade"))
    return (rank_by_value(s, ["school_id"], "grade", "grade_rank", descending=True, nulls_first=True,
                          small_domain=True)
            .select("school_name", "full_name", "grade", "grade_rank")
            .orderBy("school_name", "grade_rank"))


def cumulative_salary_df(teacher: DataFrame, school: DataFrame) -> DataFrame:
    """Each teacher with the total salary of their school: the whole group's
    sum on every row, not a running total (see ``running_salary`` for that)."""
    t = _teachers_at_schools(teacher, school)
    return (group_total(t, ["school_id"], "salary", "cumulative_salary")
            .select("school_name", "teacher_name", "hire_date", "salary",
                    F.col("cumulative_salary").cast("decimal(20,2)").alias("cumulative_salary"))
            .orderBy("hire_date"))


def running_salary_df(teacher: DataFrame, school: DataFrame) -> DataFrame:
    """Running salary total within the school by hire date (nulls last), then
    teacher id."""
    t = _teachers_at_schools(teacher, school)
    return (bucketed_running_sum(t, ["school_id"], "hire_date", "teacher_id", "salary", "cumulative_salary")
            .select("teacher_id", "school_name", "teacher_name", "hire_date", "salary",
                    F.col("cumulative_salary").cast("decimal(20,2)").alias("cumulative_salary")))


def teacher_load_df(student: DataFrame, teacher: DataFrame, school: DataFrame) -> DataFrame:
    """Per student: their teacher's student count and the teacher's rank by
    count within the teacher's own school. Teachers without students are not
    ranked; the school shown is the student's."""
    counts = (student.where(F.col("teacher_id").isNotNull()).groupBy("teacher_id")
              .agg(F.count(F.lit(1)).alias("student_count")))
    teachers = teacher.select("teacher_id", F.col("school_id").alias("teacher_school_id"),
                              person_name("first_name", "last_name").alias("teacher_name"))
    ranked = rank_by_value(teachers.join(counts, "teacher_id"), ["teacher_school_id"],
                           "student_count", "teacher_rank", descending=True)
    return (student.join(school.select("school_id", "school_name"), "school_id")
            .join(ranked, "teacher_id")
            .select("school_name", "teacher_name",
                    person_name("first_name", "last_name").alias("student_name"),
                    "student_count", "teacher_rank")
            .orderBy("school_name", "teacher_rank", "teacher_name", "student_name"))


def renumber_students_df(student: DataFrame) -> DataFrame:
    """Dense sequential ids 1..n by student_id, as a serial column assigns."""
    return assign_ids(student.select("student_id"), "student_id", "new_id")


def school_constraint_audit_df(school: DataFrame, teacher: DataFrame, student: DataFrame) -> DataFrame:
    """Violations of the school, teacher and student table definitions."""
    def out(tbl: str, key: str):
        return [F.lit(tbl).alias("tbl"), F.col(key).alias("id")]
    return union_all([
        audit_table(school, "school_id", out("school", "school_id"),
                    not_null=["school_name", "city"],
                    checks={"established_year": F.col("established_year") > 1900},
                    widths={"school_name": 100, "city": 50}),
        audit_table(teacher, "teacher_id", out("teacher", "teacher_id"),
                    not_null=["first_name", "last_name", "department"],
                    checks={"salary": F.col("salary") >= 0},
                    widths={"first_name": 50, "last_name": 50, "department": 50},
                    foreign_keys=[("school_id", school, "school_id")]),
        audit_table(student, "student_id", out("student", "student_id"),
                    not_null=["first_name", "last_name"],
                    checks={"grade": F.col("grade").between(1, 12)},
                    widths={"first_name": 50, "last_name": 50},
                    foreign_keys=[("school_id", school, "school_id"),
                                  ("teacher_id", teacher, "teacher_id")]),
    ])


# ---------------------------------------------------------------- jobs over a data folder

def students_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per school name, largest first."""
    return students_per_school_df(_t(spark, data_dir, "school"), _t(spark, data_dir, "student"))


def high_paying_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments with a mean salary above 55,000."""
    return high_paying_departments_df(_t(spark, data_dir, "teacher"))


def teacher_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teachers ranked by salary within their school."""
    return teacher_salary_rank_df(_t(spark, data_dir, "teacher"), _t(spark, data_dir, "school"))


def student_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with completed years since enrollment, as of 2025-06-01."""
    return student_seniority_df(_t(spark, data_dir, "student"))


def student_grade_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students ranked by grade within their school."""
    return student_grade_rank_df(_t(spark, data_dir, "student"), _t(spark, data_dir, "school"))


def cumulative_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teachers with their school's total salary."""
    return cumulative_salary_df(_t(spark, data_dir, "teacher"), _t(spark, data_dir, "school"))


def running_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running salary totals by hire date within each school."""
    return running_salary_df(_t(spark, data_dir, "teacher"), _t(spark, data_dir, "school"))


def teacher_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with their teacher's load and rank."""
    return teacher_load_df(_t(spark, data_dir, "student"), _t(spark, data_dir, "teacher"),
                           _t(spark, data_dir, "school"))


def renumber_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with sequential ids."""
    return renumber_students_df(_t(spark, data_dir, "student"))


def school_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """School, teacher and student rows breaking their table definitions."""
    return school_constraint_audit_df(_t(spark, data_dir, "school"), _t(spark, data_dir, "teacher"),
                                      _t(spark, data_dir, "student"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement states independently what the job of the same name returns,
# over the tables registered as views under their own names.

STUDENTS_PER_SCHOOL_SQL = """
SELECT s.school_name, count(st.student_id) AS student_count
FROM school s LEFT JOIN student st ON st.school_id = s.school_id
GROUP BY s.school_name
"""

HIGH_PAYING_DEPARTMENTS_SQL = """
WITH a AS (
  SELECT department, CAST(sum(salary) * 100 AS HUGEINT) AS c, count(salary) AS n
  FROM teacher GROUP BY department HAVING count(salary) > 0)
SELECT department, sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 AS avg_salary
FROM a WHERE c > 5500000 * n
"""

TEACHER_SALARY_RANK_SQL = """
SELECT concat(t.first_name, ' ', t.last_name) AS teacher_name, s.school_name, t.salary,
       rank() OVER (PARTITION BY t.school_id ORDER BY t.salary DESC NULLS FIRST) AS salary_rank
FROM teacher t JOIN school s ON s.school_id = t.school_id
"""

STUDENT_SENIORITY_SQL = """
SELECT first_name || ' ' || last_name AS student_name, enrollment_date,
       CAST(trunc((20250601 - (year(enrollment_date) * 10000 + month(enrollment_date) * 100
                               + day(enrollment_date))) / 10000) AS BIGINT) || ' years' AS seniority
FROM student
"""

STUDENT_GRADE_RANK_SQL = """
SELECT s.school_name, concat(st.first_name, ' ', st.last_name) AS full_name, st.grade,
       rank() OVER (PARTITION BY st.school_id ORDER BY st.grade DESC NULLS FIRST) AS grade_rank
FROM student st JOIN school s ON s.school_id = st.school_id
"""

CUMULATIVE_SALARY_SQL = """
SELECT s.school_name, concat(t.first_name, ' ', t.last_name) AS teacher_name, t.hire_date, t.salary,
       sum(t.salary) OVER (PARTITION BY t.school_id) AS cumulative_salary
FROM teacher t JOIN school s ON s.school_id = t.school_id
"""

RUNNING_SALARY_SQL = """
SELECT t.teacher_id, s.school_name, concat(t.first_name, ' ', t.last_name) AS teacher_name,
       t.hire_date, t.salary,
       sum(t.salary) OVER (PARTITION BY t.school_id ORDER BY t.hire_date ASC NULLS LAST, t.teacher_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_salary
FROM teacher t JOIN school s ON s.school_id = t.school_id
"""

TEACHER_LOAD_SQL = """
WITH c AS (SELECT teacher_id, count(*) AS student_count FROM student
           WHERE teacher_id IS NOT NULL GROUP BY teacher_id),
r AS (SELECT t.teacher_id, concat(t.first_name, ' ', t.last_name) AS teacher_name, c.student_count,
             rank() OVER (PARTITION BY t.school_id ORDER BY c.student_count DESC) AS teacher_rank
      FROM teacher t JOIN c ON c.teacher_id = t.teacher_id)
SELECT s.school_name, r.teacher_name, concat(st.first_name, ' ', st.last_name) AS student_name,
       r.student_count, r.teacher_rank
FROM student st JOIN school s ON s.school_id = st.school_id JOIN r ON r.teacher_id = st.teacher_id
"""

RENUMBER_STUDENTS_SQL = """
SELECT student_id, row_number() OVER (ORDER BY student_id) AS new_id FROM student
"""

SCHOOL_CONSTRAINT_AUDIT_SQL = """
SELECT 'school' AS tbl, school_id AS id, 'primary_key' AS rule FROM school
 WHERE school_id IS NULL OR school_id IN (SELECT school_id FROM school GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'school', school_id, 'not_null:school_name' FROM school WHERE school_name IS NULL
UNION ALL SELECT 'school', school_id, 'not_null:city' FROM school WHERE city IS NULL
UNION ALL SELECT 'school', school_id, 'check:established_year' FROM school WHERE established_year <= 1900
UNION ALL SELECT 'school', school_id, 'width:school_name' FROM school WHERE length(school_name) > 100
UNION ALL SELECT 'school', school_id, 'width:city' FROM school WHERE length(city) > 50
UNION ALL SELECT 'teacher', teacher_id, 'primary_key' FROM teacher
 WHERE teacher_id IS NULL OR teacher_id IN (SELECT teacher_id FROM teacher GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'teacher', teacher_id, 'not_null:first_name' FROM teacher WHERE first_name IS NULL
UNION ALL SELECT 'teacher', teacher_id, 'not_null:last_name' FROM teacher WHERE last_name IS NULL
UNION ALL SELECT 'teacher', teacher_id, 'not_null:department' FROM teacher WHERE department IS NULL
UNION ALL SELECT 'teacher', teacher_id, 'check:salary' FROM teacher WHERE salary < 0
UNION ALL SELECT 'teacher', teacher_id, 'foreign_key:school_id' FROM teacher
 WHERE school_id IS NOT NULL AND school_id NOT IN (SELECT school_id FROM school WHERE school_id IS NOT NULL)
UNION ALL SELECT 'teacher', teacher_id, 'width:first_name' FROM teacher WHERE length(first_name) > 50
UNION ALL SELECT 'teacher', teacher_id, 'width:last_name' FROM teacher WHERE length(last_name) > 50
UNION ALL SELECT 'teacher', teacher_id, 'width:department' FROM teacher WHERE length(department) > 50
UNION ALL SELECT 'student', student_id, 'primary_key' FROM student
 WHERE student_id IS NULL OR student_id IN (SELECT student_id FROM student GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'student', student_id, 'not_null:first_name' FROM student WHERE first_name IS NULL
UNION ALL SELECT 'student', student_id, 'not_null:last_name' FROM student WHERE last_name IS NULL
UNION ALL SELECT 'student', student_id, 'check:grade' FROM student WHERE grade < 1 OR grade > 12
UNION ALL SELECT 'student', student_id, 'foreign_key:school_id' FROM student
 WHERE school_id IS NOT NULL AND school_id NOT IN (SELECT school_id FROM school WHERE school_id IS NOT NULL)
UNION ALL SELECT 'student', student_id, 'foreign_key:teacher_id' FROM student
 WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT teacher_id FROM teacher WHERE teacher_id IS NOT NULL)
UNION ALL SELECT 'student', student_id, 'width:first_name' FROM student WHERE length(first_name) > 50
UNION ALL SELECT 'student', student_id, 'width:last_name' FROM student WHERE length(last_name) > 50
"""
