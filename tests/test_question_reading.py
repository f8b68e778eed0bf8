"""Tests for phrase matching and period parsing in questions, and the resulting answers. All questions are synthetic."""

import html
import re
import unicodedata
from collections import Counter, defaultdict
from random import Random

import pytest

from civicstats.operators import phrases
from civicstats.plans.answers import answer_questions
from civicstats.plans.outbox import answer_email_outbox
from tests.support import read_rows, collect_dicts, collect_tuples, write_table

PERIOD_CASES = {
    None: (None, None, None, "year"),
    "２０１９年の人口": ("2019", "2019", None, "year"),
    "2019年3月と2018年12月": ("2018-12", "2019-03", None, "month"),
    "2015年度から2020年まで毎月": ("2015", "2020", None, "month"),
    "2015年04月以降": ("2015-04", None, None, "month"),
    "SINCE 2015, not 2012": ("2012", None, None, "year"),
    "2012年までと2022年以降": (None, None, None, "year"),
    "2019年13月から": ("2019", "2019", None, "year"),
    "until 2001 and again 2001": (None, "2001", None, "year"),
    "1899, 2100, 12019 and 20190": (None, None, None, "year"),
    "過去100年、いや直近③年か last 5 years": (None, None, 3, "year"),
    "Monthly, last 12 years": (None, None, 12, "month"),
    "ここ2年と2020": ("2020", "2020", None, "year"),
}


def months(start, end):
    return [
        month
        for year in range(2015, 2024)
        for n in range(1, 13)
        if start <= (month := f"{year}-{n:02d}") <= end
    ]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_find_phrases_returns_all_occurrences(spark, monkeypatch, configure, broadcast):
    monkeypatch.setattr(phrases, "STEM_LENGTH", 3)
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    rng = Random(0)
    texts = [
        (n, n % 2, "".join(rng.choices("ab😀\n", k=rng.randrange(40))))
        for n in range(80)
    ] + [(80, 0, None)]
    phrase_rows = [
        (n % 3, "".join(rng.choices("ab😀\n", k=rng.randrange(6)))) for n in range(400)
    ] + [(0, None)]
    expected = {
        (text_id, scope, phrase, offset)
        for text_id, scope, text in texts
        for phrase_scope, phrase in phrase_rows
        for offset in range(len(text or ""))
        if phrase and phrase_scope == scope and text.startswith(phrase, offset)
    }
    texts = spark.createDataFrame(texts, "id int, scope int, text string")
    actual = phrases.find_phrases(
        texts,
        spark.createDataFrame(phrase_rows, "scope int, phrase string"),
        "id",
        ["scope"],
    )
    assert collect_tuples(actual) == sorted(expected)


@pytest.fixture(scope="module")
def dated(sample_dir, tmp_path_factory):
    """Return a directory with nine years of statistics, and (question, expected source, expected periods) cases."""
    input_dir = tmp_path_factory.mktemp("dated")
    model = read_rows(sample_dir, "semantic_model")
    descriptions = {entry["entry_name"]: entry["description"] for entry in model}
    cases = [
        (
            "2015年以降の" + descriptions["population_vitals"],
            "population_vitals",
            months("2015-01", "2023-12"),
        ),
        (
            "直近3年" + descriptions["population_vitals"],
            "population_vitals",
            months("2021-01", "2023-12"),
        ),
        (
            descriptions["population_vitals"],
            "population_vitals",
            months("2022-01", "2023-12"),
        ),
        (
            "直近3年" + descriptions["tram_pass_share"],
            "tram_pass_share",
            ["2021", "2022", "2023"],
        ),
        *(
            ("2016年3月" + descriptions[name], name, ["2016-03"])
            for name in (
                "population_vitals",
                "tram_pass_share",
                "population_vs_waste",
                "fire_vs_accidents",
            )
        ),
        ("2019年3月の人口", "population.people", ["2019-03"]),
        (
            "2019年11月から2020年2月までの人口",
            "population.people",
            months("2019-11", "2020-02"),
        ),
        ("令和2年4月～6月の人口", "population.people", months("2020-04", "2020-06")),
        (
            "人口 since October 2023, and in 2016-05",
            "population.people",
            ["2016-05", *months("2023-10", "2023-12")],
        ),
        ("過去1年の人口を月ごとに", "population.people", months("2023-01", "2023-12")),
        (
            "<2016年と2017年>の人口を\nＤｅｓｋ1@office.example & x@far.example へ",
            "population.people",
            ["2016", "2017"],
        ),
        (
            "desk2@office.example, desk2@office.example.org, desk2@office.example",
            None,
            [None],
        ),
    ]
    write_table(
        input_dir,
        "user_questions",
        [{"question_id": n, "question": case[0]} for n, case in enumerate(cases)],
    )
    member_by_series = {"population": "総数", "tram": "総数", "fire": "建物"}
    rows = [
        {
            "series": series,
            "stat_year": month[:4],
            "stat_month": month,
            "member1": member,
            "value1": "1234",
        }
        for series, member in member_by_series.items()
        for month in months("2015-01", "2023-12")
    ]
    tables = {
        "semantic_model": model,
        "semantic_flags": read_rows(sample_dir, "semantic_flags"),
        "stat_rows": rows,
    }
    for name, table_rows in tables.items():
        write_table(input_dir, name, table_rows)
    return write_table(input_dir, "chunk_changes", []), cases


def test_report_and_fact_answers_cover_exactly_the_requested_periods(spark, dated):
    input_dir, cases = dated
    actual = defaultdict(set)
    for question_id, *row in collect_tuples(
        answer_questions(spark, input_dir), "question_id", "source", "period"
    ):
        actual[cases[question_id][0]].add(tuple(row))
    assert actual == {
        text: {(source, period) for period in periods}
        for text, source, periods in cases
    }


def test_outbox_escapes_html_quarantines_refused_recipients_and_is_idempotent(
    spark, dated, store
):
    input_dir, cases = dated
    answer_email_outbox(spark, input_dir, store_dir=store.root)
    emails = collect_tuples(answer_email_outbox(spark, input_dir, store_dir=store.root))
    last_id = len(cases) - 1
    assert [email[:4] for email in emails] == [
        (last_id - 1, "desk1@office.example", "draft", 2),
        (last_id - 1, "x@far.example", "refused", 2),
        (last_id, "desk2@office.example", "no_answer", 0),
        (last_id, "desk2@office.example.org", "refused", 0),
    ]
    subject, body = emails[0][4:]
    assert (
        all(email[4:] == (None, None) for email in emails[1:])
        and f"<h1>{subject}</h1>" in body
    )
    assert (
        "&lt;2016年と2017年&gt;の人口を<br>Ｄｅｓｋ1@office.example &amp; x@" in body
        and body.count("<tr>") == 3
    )
    assert (
        "<td>population.people</td><td>amount</td><td>2016</td><td></td><td></td><td>1,234</td>"
        in body
    )
    assert (
        collect_tuples(store.read("outbox"), "body_html") == [(body,)]
        and store.read("refused_recipients").count() == 2
    )


def test_sample_drafts_contain_complete_answers(spark, sample_dir):
    answers = defaultdict(list)
    answers_df = answer_questions(spark, sample_dir).filter("kind != 'none'")
    for question_id, answer in collect_tuples(answers_df, "question_id", "answer"):
        answers[question_id].append(
            html.escape(answer, quote=False).replace("\n", "<br>")
        )
    email_pattern = "[a-z0-9._%+-]+@[a-z0-9-]+(?:[.][a-z0-9-]+)+"
    expected = {
        (row["question_id"], recipient)
        for row in read_rows(sample_dir, "user_questions")
        for recipient in re.findall(
            email_pattern, unicodedata.normalize("NFKC", row["question"] or "").lower()
        )
    }
    emails = collect_dicts(answer_email_outbox(spark, sample_dir))
    assert Counter(
        (email["question_id"], email["recipient"]) for email in emails
    ) == Counter(expected)
    assert all(
        email["answer_rows"] == len(answers[email["question_id"]]) for email in emails
    )
    drafts = [email for email in emails if email["status"] == "draft"]
    rendered_answers = [
        sorted(re.findall("<td>((?:[^<]|<br>)*)</td></tr>", email["body_html"]))
        for email in drafts
    ]
    assert drafts and rendered_answers == [
        sorted(answers[email["question_id"]]) for email in drafts
    ]
