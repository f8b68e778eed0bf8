from collections import defaultdict
from datetime import datetime

import pytest

from civicstats.operators.routing import TOOLS
from civicstats.plain_sql import duckdb_sql
from civicstats.plans import dashboard, semantic
from civicstats.plans.answers import answer_questions
from tests.brute_force import latest
from tests.support import read_rows, collect_dicts, run_sql, collect_tuples, write_table

CUTOFF = datetime(2024, 10, 1)


def asked(data_dir):
    return list(
        latest(
            read_rows(data_dir, "user_questions"), "question_id", "question_id"
        ).values()
    )


def is_labelled(question):
    return question["question"] is not None and question["tool_label"] in TOOLS


def test_every_question_gets_an_answer(spark, data_dir):
    answers = collect_dicts(answer_questions(spark, data_dir))
    assert {row["question_id"] for row in answers} == {
        question["question_id"] for question in asked(data_dir)
    }
    assert {row["kind"] for row in answers} == {"figure", "passage", "none"}
    assert all(row["answer"] for row in answers)


def test_verified_question_answers_match_report_values(spark, sample_dir, tmp_path):
    model = read_rows(sample_dir, "semantic_model")
    verified = [entry for entry in model if entry["entry_kind"] == "verified_query"]
    questions = enumerate(entry["description"] for entry in verified)
    rows = [
        {"question_id": question_id, "org_code": "90000000", "question": text}
        for question_id, text in questions
    ]
    tables = {"user_questions": rows, "semantic_model": model, "chunk_changes": []}
    tables["stat_rows"] = [
        row
        for row in read_rows(sample_dir, "stat_rows")
        if row["org_code"] == "90000000"
    ]
    (input_dir,) = {write_table(tmp_path, name, rows) for name, rows in tables.items()}
    report_rows = [
        row
        for row in run_sql(duckdb_sql("question_verified_answers"), input_dir)
        if row["amount"] is not None
    ]
    expected = sorted(
        (
            row["source"],
            row["measure"],
            row["stat_month"] or row["stat_year"],
            row["amount"],
        )
        for row in report_rows
    )
    actual = collect_tuples(
        answer_questions(spark, input_dir), "source", "measure", "period", "amount"
    )
    assert {row[0] for row in actual} == {
        entry["entry_name"] for entry in verified
    } and len(verified) == 14
    assert actual == [(*row[:3], pytest.approx(row[3])) for row in expected]


# Expected years for each question. The questions, statistics and documents below are synthetic.
YEAR_CASES = {
    "２０１９年の路面電車の利用者は？": [2019],
    "路面電車の利用者の推移": range(2011, 2024),
    "2015年から2020年までの路面電車の利用者の推移": range(2015, 2021),
    "2016年と2019年の路面電車の利用者を比較して": [2016, 2019],
    "令和2年の路面電車の利用者": [2020],
    "平成28年度～30年度と令和元年の路面電車の利用者": range(2016, 2020),
    "2012年までと2022年以降の路面電車の利用者": [2011, 2012, 2022, 2023],
    "tram riders between 2012 and 2014, in 2016 and 2018, and since 2023": [
        2012,
        2013,
        2014,
        2016,
        2018,
        2023,
    ],
    "過去５年間の路面電車の利用者": range(2019, 2024),
    "ここ三年の路面電車の利用者": [2021, 2022, 2023],
    "tram riders in the last two years": [2022, 2023],
}
OTHER_QUESTIONS = [
    "人口",
    "人口を月ごとに",
    "人口を男女別に",
    "費目ごとの出費",
    "2016年と2019年の火災件数を比較して",
    "件数",
    None,
]
OTHER_QUESTIONS += [
    "路面電車で定期券を使う人は何割ですか",
    "2019年に路面電車で定期券を使う人は何割ですか",
]
SEARCH_CASES = {
    "橋": {"embedding": [1.0] * 64, "max_results": 1},
    "保育所": {},
    "保育所の数": {"max_results": 4},
    "保育所の話": {"max_results": 0},
    "保育所の頭": {"max_chunk_index": 1},
    "保育所の紙": {"file_filter": "f3"},
}


@pytest.fixture(scope="module")
def made_up_dir(sample_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("answers")
    questions = enumerate([*YEAR_CASES, *OTHER_QUESTIONS, *SEARCH_CASES])
    rows = [
        {"question_id": question_id, "question": text, **SEARCH_CASES.get(text, {})}
        for question_id, text in questions
    ]
    write_table(input_dir, "user_questions", rows)
    for table in ("semantic_model", "semantic_flags"):
        write_table(input_dir, table, read_rows(sample_dir, table))
    stat_rows = [
        *(
            ("A", "tram", str(year), f"{year}-05", "総数", str(year))
            for year in range(2011, 2024)
        ),
        *(
            ("A", "spending", str(year), None, f"item {item}", "1")
            for year in range(2011, 2024)
            for item in range(15)
        ),
        *(
            ("A", series, str(year), None, "建物", "3")
            for year in (2016, 2017, 2019)
            for series in ("fire", "water")
        ),
        ("A", "tram", "2019", "2019-05", "定期", "673"),
        ("A", "airport", "2019", "2019-05", "乗客", "9"),
        ("B", "tram", "2019", "2019-05", "総数", "7"),
        ("A", "population", "2019", "2019-05", "総数", "100"),
        ("A", "population", "2019", "2019-06", "男", "50"),
        ("A", "population", "2019", "2019-06", "女", "60"),
        *[("A", "population", "2020", "2020-01", "総数", "100")] * 2,
        ("A", "population", "2020", "2020-02", "総数", "130"),
        ("A", "population", "2020", "not a month", "総数", "110"),
    ]
    columns = ("org_code", "series", "stat_year", "stat_month", "member1", "value1")
    write_table(input_dir, "stat_rows", [dict(zip(columns, row)) for row in stat_rows])
    chunks = [
        (n, "A", f"c{n}", f"f{n}", n, "保育所を増やす。", [-1.0] * 64) for n in range(7)
    ]
    chunks += [
        (7, "A", "c7", "f7", 7, "道路を直す。", [1.0] * 64),
        (8, "B", "c8", "f3", 0, "保育所", [1.0] * 64),
    ]
    columns = (
        "change_id",
        "org_code",
        "chunk_id",
        "file_name",
        "chunk_index",
        "chunk_text",
        "embedding",
    )
    return write_table(
        input_dir, "chunk_changes", [dict(zip(columns, chunk)) for chunk in chunks]
    )


@pytest.fixture(scope="module")
def answers(spark, made_up_dir):
    """Return the answer rows grouped by question text."""
    questions = [*YEAR_CASES, *OTHER_QUESTIONS, *SEARCH_CASES]
    rows_by_question = defaultdict(list)
    result = answer_questions(spark, made_up_dir)
    for question_id, *row in collect_tuples(
        result, "question_id", "source", "period", "label", "amount", "answer"
    ):
        rows_by_question[questions[question_id]].append(tuple(row))
    return rows_by_question


@pytest.mark.parametrize("question", YEAR_CASES)
def test_answer_covers_requested_years_or_defaults_to_all(answers, question):
    expected = [("tram.riders", str(year), None, year) for year in YEAR_CASES[question]]
    assert [row[:4] for row in answers[question]] == expected


def test_numeric_answer_includes_a_sentence(answers):
    assert (
        answers["２０１９年の路面電車の利用者は？"][0][4]
        == "路面電車の利用の「乗車人数【人】」は、2019年に2,019でした。"
    )


def test_answer_includes_full_requested_breakdown(answers):
    expected_by_month = {
        "2019-05": 100.0,
        "2019-06": 110.0,
        "2020-01": 100.0,
        "2020-02": 130.0,
    }
    assert {row[1]: row[3] for row in answers["人口を月ごとに"]} == expected_by_month
    assert dict(row[2:4] for row in answers["人口を男女別に"] if row[1] == "2019") == {
        "総数": 100.0,
        "男": 50.0,
        "女": 60.0,
    }
    assert len({row[1:3] for row in answers["費目ごとの出費"]}) == 13 * 15


def test_yearly_level_metric_is_consistent_across_outputs_despite_duplicate_month(
    spark, made_up_dir, answers
):
    assert [row[1:4] for row in answers["人口"]] == [
        ("2019", None, 105.0),
        ("2020", None, 110.0),
    ]
    totals = semantic.facts_yearly_totals(spark, made_up_dir)
    totals = totals.filter("metric = 'population.people' AND stat_year = '2020'")
    assert collect_tuples(totals, "amount", "months") == [(110.0, 2)]
    assert collect_tuples(
        dashboard.dash_demography(spark, made_up_dir, start=2020), "mean_total"
    ) == [(110.0,)]


def test_ambiguous_synonym_resolves_to_series_named_in_question(answers):
    assert [row[:2] for row in answers["2016年と2019年の火災件数を比較して"]] == [
        ("fire.cases", "2016"),
        ("fire.cases", "2019"),
    ]
    assert {row[0] for row in answers["件数"]} == {"fire.cases", "water.accounts"}


def test_verified_question_returns_share_for_requested_year_or_all_years(answers):
    expected_share = (
        "tram_pass_share",
        "2019",
        None,
        33.3,
        "定期の割合（%）は、2019年に33.3でした。",
    )
    all_years = answers["路面電車で定期券を使う人は何割ですか"]
    single_year = answers["2019年に路面電車で定期券を使う人は何割ですか"]
    assert (
        expected_share in all_years
        and len(all_years) == 13 * 4
        and expected_share in single_year
        and len(single_year) == 4
    )


def test_passage_retrieval_falls_back_from_vector_to_lexical_search_and_applies_filters(
    answers,
):
    assert {
        text: [row[0] for row in answers[text]] for text in (*SEARCH_CASES, None)
    } == {
        "橋": ["c7"],
        "保育所": ["c0", "c1", "c2", "c3", "c4"],
        "保育所の数": ["c0", "c1", "c2", "c3"],
        "保育所の話": [None],
        "保育所の頭": ["c0", "c1"],
        "保育所の紙": ["c3"],
        None: [None],
    }
