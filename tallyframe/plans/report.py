"""The names report: eight questions about births, answered in one read.

The records are reduced once to totals per (name, year, gender, state) and
that compact table is checkpointed to the shared checkpoint folder; every
question is then answered from it. The input is therefore read once, and a
lost executor recomputes nothing upstream of the checkpoint.

The report is one row per question (``question``, ``label``, ``answer``)
and is also written as UTF-8 text: per question, the label, one space, the
answer and two newlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import births as B
from tallyframe.operators.ingest import parse_name_records
from tallyframe.session import checkpoint_root, scratch_path
from tallyframe.sources.logs import lines_of_files
from tallyframe.sources.runs import latest_run_folder, new_run_folder, record_run
from tallyframe.sources.tables import read_table, spread_for_parsing

# The eight question labels of the report, in order. Question 3's label
# names 1948 while its answer sums every year; a year passed to the report
# replaces the 1948. Question 5's label carries the chosen name.
REPORT_LABELS = [
    "1) Most unpopular male name:",
    "2) 10 most popular female names:",
    "3) State where most children were born in 1948:",
    "4) Number of newborns throughout the years:",
    "5) Percentage of name 'Lucy' throughout the years:",
    "6) Total number of children born:",
    "7) Number of unique names:",
    "8) Number of unique states:",
]


def _labels(name: str, year: int | None) -> list[str]:
    labels = list(REPORT_LABELS)
    labels[4] = labels[4].replace("'Lucy'", f"'{name}'")
    if year is not None:
        labels[2] = labels[2].replace("1948", str(year))
    return labels


def _section(question: int, label: str, answer_df: DataFrame, answer_expr) -> DataFrame:
    # One-row aggregate: always yields a row, with '' when there is no value.
    return answer_df.agg(F.coalesce(answer_expr, F.lit("")).alias("answer")).select(
        F.lit(question).cast("int").alias("question"), F.lit(label).alias("label"), "answer")


def _sorted_join(df: DataFrame, order_col: str, text, sep: str):
    # Joins at most a bounded list: k names or one entry per calendar year.
    return F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), text.alias("t")))),
                    lambda x: x["t"]), sep)


def build_report(compact: DataFrame, name: str = "Lucy", year: int | None = None,
                 k: int = 10) -> DataFrame:
    """The eight answers over totals per (name, year, gender, state)."""
    labels = _labels(name, year)
    q1 = B.least_popular_name(compact, "M")
    q2 = B.top_names(compact, "F", k)
    q3 = B.top_state(compact, year)
    q4 = B.births_by_key(compact, "year")
    q5 = B.name_share_by_year(compact, name)
    sections = [
        _section(1, labels[0], q1, F.max("name")),
        _section(2, labels[1], q2, _sorted_join(q2, "rank", F.col("name"), ", ")),
        _section(3, labels[2], q3, F.max("state")),
        _section(4, labels[3], q4, _sorted_join(
            q4, "year", F.concat(F.lit("\n"), F.col("year").cast("string"), F.lit(": "),
                                 F.col("births").cast("string")), "")),
        _section(5, labels[4], q5, _sorted_join(
            q5, "year", F.concat(F.lit("\n"), F.col("year").cast("string"), F.lit(": "),
                                 F.coalesce(F.format_string("%.2f", F.col("percent")), F.lit(""))), "")),
        _section(6, labels[5], B.total_births(compact), F.max(F.col("total_births").cast("string"))),
        _section(7, labels[6], B.distinct_names(compact), F.max(F.col("num_names").cast("string"))),
        _section(8, labels[7], B.distinct_states(compact), F.max(F.col("num_states").cast("string"))),
    ]
    report = sections[0]
    for s in sections[1:]:
        report = report.unionByName(s)
    return report


def write_report_text(report: DataFrame, output_path: str) -> str:
    """Write the report as one UTF-8 text file, as the current run under ``output_path``.

    Returns the run's folder. Readers of ``output_path`` follow the record of runs
    (see :mod:`tallyframe.sources.runs`); earlier reports are not deleted.
    """
    folder = new_run_folder(output_path)
    (report.repartition(1).sortWithinPartitions("question")
     .select(F.concat(F.col("label"), F.lit(" "), F.col("answer"), F.lit("\n")).alias("value"))
     .write.mode("errorifexists").option("lineSep", "\n").text(folder))
    record_run(report.sparkSession, output_path, folder)
    return folder


def names_report_from_lines(lines: DataFrame, output_path: str, name: str = "Lucy",
                            year: int | None = None) -> DataFrame:
    """Parse the lines, answer the eight questions and write the text report."""
    spark = lines.sparkSession
    checkpoint_root(spark)
    records = parse_name_records(lines)
    compact = (records.groupBy("name", "year", "gender", "state")
               .agg(F.sum(B.births_col()).alias("births"))
               .checkpoint(eager=True))
    report = build_report(compact, name, year).checkpoint(eager=True)
    write_report_text(report, output_path)
    return report


def names_report_file(spark: SparkSession, input_path: str, output_path: str,
                      name: str = "Lucy", year: int | None = None) -> DataFrame:
    """Run the report over a text file of name records; return the written text's lines.

    ``input_path`` is a file, or a folder of part files. The text replaces earlier
    reports for readers of ``output_path``.
    """
    lines = spark.read.option("lineSep", "\n").text(input_path).withColumnRenamed("value", "line")
    names_report_from_lines(lines, output_path, name, year)
    written = (spark.read.text(latest_run_folder(spark, output_path), wholetext=True)
               .select(F.col("_metadata.file_path").alias("path"), "value"))
    return lines_of_files(written, "value", "\n").select("line_number", "line")


def names_report(spark: SparkSession, data_dir: str, output_path: str | None = None,
                 name: str = "Lucy", year: int | None = None) -> DataFrame:
    """Run the report over the ``name_lines`` table of ``data_dir``.

    Without ``output_path`` the text goes to a new folder under the shared
    checkpoint folder.
    """
    out = output_path or scratch_path(spark, "names-report")
    lines = spread_for_parsing(read_table(spark, data_dir, "name_lines"))
    return names_report_from_lines(lines, out, name, year)
