"""Course reports over student and exam JSON documents.

``course_docs`` holds one JSON document per row.  Students are typed with a
declared schema (GPA is read as text first so a quoted number is not lost);
exam documents are flattened into one row per score entry with a single
scan.  Each public function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.operators import relational as R
from kelpie.sources.documents import is_json_object
from kelpie.sources.tables import read_table

STUDENT_SCHEMA = "Name string, Major string, GPA string, Gender string, Age string"
EXAM_NAMES = ("Exam 1", "Exam 2", "Exam 3")
EXAM_SCHEMA = "term string, " + ", ".join(
    f"`{e}` array<struct<Name: string, Score: string>>" for e in EXAM_NAMES)

# A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_number(text: Column) -> Column:
    """Text that reads fully as a decimal number (surrounding spaces allowed)
    as a double, else null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def read_whole(text: Column) -> Column:
    """Text holding a whole number as a bigint, else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_replace(t, r"\.0*$", "").try_cast("bigint"))


def students(course_docs: DataFrame) -> DataFrame:
    """Typed student rows from student documents that parse as JSON objects."""
    docs = course_docs.where((F.col("kind") == "student") & is_json_object("body"))
    b = F.from_json("body", STUDENT_SCHEMA)
    return docs.select("doc_id", b.alias("b")).select(
        "doc_id", F.col("b.Name").alias("name"), F.col("b.Major").alias("major"),
        read_number(F.col("b.GPA")).alias("gpa"), F.col("b.Gender").alias("gender"),
        read_whole(F.col("b.Age")).alias("age"))


def exam_scores(course_docs: DataFrame) -> DataFrame:
    """One row per score entry of every exam array, with its 1-based position."""
    docs = course_docs.where((F.col("kind") == "exam") & is_json_object("body"))
    b = docs.select("doc_id", F.from_json("body", EXAM_SCHEMA).alias("b"))
    sheets = b.select("doc_id", F.col("b.term").alias("term"), F.inline(F.array(*[
        F.struct(F.lit(e).alias("exam"), F.col("b").getField(e).alias("entries"))
        for e in EXAM_NAMES])))
    flat = sheets.select("doc_id", "term", "exam", F.posexplode("entries").alias("pos", "e"))
    return flat.select("doc_id", "term", "exam", (F.col("pos") + 1).cast("int").alias("position"),
                       F.col("e.Name").alias("name"), read_whole(F.col("e.Score")).alias("score"))


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "course_docs")


def course_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed student table; GPA read whether number or quoted text."""
    return students(_docs(spark, tables_dir))


def exam_scores_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exam document's score arrays as one row per entry."""
    return exam_scores(_docs(spark, tables_dir))


def distinct_majors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct majors, compared exactly."""
    return R.distinct_values(course_students(spark, tables_dir), ["major"])


def male_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose gender is exactly 'Male'."""
    s = course_students(spark, tables_dir)
    return s.where(F.col("gender") == "Male").select("doc_id", "name", "major", "age")


def mean_age_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students and mean age per gender value (null gender is its own group)."""
    s = course_students(spark, tables_dir)
    return s.groupBy("gender").agg(F.count(F.lit(1)).alias("students"), F.avg("age").alias("mean_age"))


def students_under_22(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students younger than 22 (unknown ages excluded)."""
    s = course_students(spark, tables_dir)
    return s.where(F.col("age") < 22).select("doc_id", "name", "age")


def students_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All students from oldest to youngest, numbered; unknown ages last."""
    s = course_students(spark, tables_dir)
    numbered = R.number_rows(s, ["age_missing", F.col("neg_age"), "doc_id"], "position",
                             prepare={"age_missing": F.col("age").isNull(),
                                      "neg_age": -F.col("age")})
    return numbered.select("position", "doc_id", "name", "age")


def mean_score_by_exam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and mean score of each exam across all documents."""
    e = exam_scores_flat(spark, tables_dir)
    return e.groupBy("exam").agg(F.count(F.lit(1)).alias("entries"), F.avg("score").alias("mean_score"))


def extreme_exam_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry equal to the lowest or highest score overall, ties kept."""
    e = exam_scores_flat(spark, tables_dir)
    return R.extreme_rows(e, "score").select("doc_id", "exam", "position", "name", "score")


def exam_scores_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exam sheet ranked by score descending (ties by position, nulls last).

    A sheet is one array of one document, so the window's groups are small.
    """
    e = exam_scores_flat(spark, tables_dir)
    w = Window.partitionBy("doc_id", "exam").orderBy(F.col("score").desc_nulls_last(), "position")
    return e.select("doc_id", "exam", F.row_number().over(w).cast("int").alias("place"), "name", "score")


def exam_score_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (name, score, exam) rows of the three exams."""
    e = exam_scores_flat(spark, tables_dir).select("name", "score", "exam")
    parts = [e.where(F.col("exam") == x) for x in EXAM_NAMES]
    return R.union_distinct(*parts)
