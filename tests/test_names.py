"""Name records: parse rules, the eight answers, ties, rounding and the report text.

The records below are made up for the tests; the last six lines are
deliberately malformed.
"""

from __future__ import annotations

import glob

import pytest

from tallyframe.operators import births as B
from tallyframe.operators import sketches as K
from tallyframe.operators.ingest import parse_name_records
from tallyframe.plans.report import REPORT_LABELS, names_report_from_lines
from tallyframe.sources.runs import latest_run_folder

SAMPLE = [
    "Id,Name,Year,Gender,State,Count",
    "1,Lucy,1947,F,NY,1",
    "2,Mary,1947,F,NY,499",
    "3,John,1947,M,NY,300",
    "4,Lucy,1948,F,CA,15",
    "5,Lucy,1948,M,CA,5",
    "6,Abe,1948,M,CA,5",
    "7,Anna,1948,F,NY,16,extra",
    "8,Mary,1949,F,TX,9",
    "9,Pat,1949,f,TX,7",
    "10,Sam,1949,M,TX",
    "11,Tom,1949,M,TX, 7",
    "x,Ray,1949,M,TX,7",
    '13,"Lee, Jr",1949,M,TX,7',
    "14,Max,1949,M,TX,2147483648",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLE)], "line_no bigint, line string")


@pytest.fixture()
def records(lines):
    return parse_name_records(lines)


def test_keeps_eight_records(lines, records):
    assert sorted(r.id for r in records.collect()) == list(range(1, 9))
    rejected = parse_name_records(lines, keep=["line_no"], mode="rejected").collect()
    assert sorted(r.line_no for r in rejected) == [0, 9, 10, 11, 12, 13, 14]


def test_strict_mode_fails_on_header(lines):
    with pytest.raises(Exception, match="Invalid argument: Id,Name"):
        parse_name_records(lines.where("line_no = 0"), mode="strict").collect()


def test_answers(records):
    assert [tuple(r) for r in B.least_popular_name(records).collect()] == [("Abe", 5)]
    assert [tuple(r) for r in B.top_names(records).collect()] == [
        (1, "Mary", 508), (2, "Anna", 16), (3, "Lucy", 16)]
    assert [tuple(r) for r in B.top_state(records).collect()] == [("NY", 816)]
    assert [tuple(r) for r in B.top_state(records, 1948).collect()] == [("CA", 25)]
    assert [tuple(r) for r in B.births_by_year(records).collect()] == [
        (1947, 800), (1948, 41), (1949, 9)]
    share = [(r.year, r.percent) for r in B.name_share_by_year(records).collect()]
    assert share == [(1947, 0.13), (1948, 48.78)]
    assert B.total_births(records).first().total_births == 850
    assert B.distinct_names(records).first().num_names == 5
    assert B.distinct_states(records).first().num_states == 3


def test_empty_input(spark):
    empty = parse_name_records(spark.createDataFrame([], "line string"))
    assert B.least_popular_name(empty).count() == 0
    assert B.total_births(empty).first().total_births == 0
    assert B.distinct_names(empty).first().num_names == 0
    assert K.approx_distinct_names(empty).first().num_names_estimate == 0.0


def test_sums_do_not_wrap(spark):
    lines = spark.createDataFrame([("1,Big,2000,F,AA,2000000000",), ("2,Big,2000,F,AA,2000000000",)],
                                  "line string")
    assert B.total_births(parse_name_records(lines)).first().total_births == 4_000_000_000


def test_zero_year_total_gives_null_percent(spark):
    lines = spark.createDataFrame([("1,Lucy,2000,F,AA,5",), ("2,Other,2000,M,AA,-5",)], "line string")
    assert B.name_share_by_year(parse_name_records(lines)).first().percent is None


def test_rounding_uses_the_exact_fraction(spark):
    # 100 * 201 / 20000 = 1.005 exactly, which rounds half away from zero to 1.01.
    lines = spark.createDataFrame([("1,Lucy,2000,F,AA,201",), ("2,Other,2000,M,AA,19799",)], "line string")
    assert B.name_share_by_year(parse_name_records(lines)).first().percent == 1.01


def test_empty_name_and_repeats(spark):
    lines = spark.createDataFrame([("1,,2000,F,AA,5",), ("1,,2000,F,AA,5",)], "line string")
    recs = parse_name_records(lines)
    assert [tuple(r) for r in B.births_by_name(recs).collect()] == [("", 10)]


def test_report_rows_and_text(spark, lines, scratch):
    rows = names_report_from_lines(lines, f"{scratch}/report").orderBy("question").collect()
    out = latest_run_folder(spark, f"{scratch}/report").replace("file:", "")
    assert [r.label for r in rows] == REPORT_LABELS
    answers = [r.answer for r in rows]
    assert answers == ["Abe", "Mary, Anna, Lucy", "NY", "\n1947: 800\n1948: 41\n1949: 9",
                       "\n1947: 0.13\n1948: 48.78", "850", "5", "3"]
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert text == "".join(f"{label} {answer}\n\n" for label, answer in zip(REPORT_LABELS, answers))


def test_case_variants(spark):
    # Made-up spellings: decomposed accent, upper case and padding.
    lines = spark.createDataFrame([("1,René,2000,M,AA,1",), ("2,RENÉ,2000,M,AA,2",),
                                   ("3, René ,2000,M,AA,3",), ("4,Solo,2000,M,AA,4",)], "line string")
    rows = B.name_case_variants(parse_name_records(lines)).collect()
    assert len(rows) == 1 and rows[0].canonical == "rené" and rows[0].variants == 3
    assert rows[0].births == 6


def test_approx_top_names_matches_exact_top(records):
    approx = [(r.rank, r.name) for r in K.approx_top_names(records, "F", 2).collect()]
    assert approx == [(1, "Mary"), (2, "Anna")]


def test_likely_misspelled_names_equal_brute_force(spark):
    # Made-up names: equal totals, an empty name, repeated letters and letters beyond 16 bits.
    births = {"": 3, "A": 5, "B": 5, "Ann": 9, "Anna": 50, "Anne": 50, "Hanna": 7, "Aann": 1, "Nan": 2,
              "Jo😀": 4, "Jo": 8, "Joe": 8, "Jon": 6, "Zachary": 2, "ann": 0, "An": 9,
              "Jo😁": 6, "Bn": 4, "Zacharyy": 3}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:n] + long[n + 1:] == short for n in range(len(long)))

    wanted = set()
    for name, own in births.items():
        others = [(-n, other) for other, n in births.items() if n > own and near(name, other)]
        if others:
            wanted.add((name, own, min(others)[1], -min(others)[0]))
    records = spark.createDataFrame([*births.items(), ("Jo", 0)], "name string, births int")
    got = [tuple(row) for row in B.likely_misspelled_names(records).collect()]
    assert len(wanted) > 8 and len(got) == len(wanted) and set(got) == wanted


def test_long_names_are_not_copied_for_each_letter(spark):
    # Made-up names of 20,000 letters; a copy for each letter would take 400 MB a name.
    long = "ab" * 10_000
    records = spark.createDataFrame([(long, 5), (long[:-1], 9), (long[1:] + "c", 7), (long[:-1] + "c", 6)],
                                    "name string, births int")
    found = B.likely_misspelled_names(records)
    assert {(row.births, row.suggestion_births) for row in found.collect()} == {(5, 9), (6, 9)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Window" in line and "name#" in line]
