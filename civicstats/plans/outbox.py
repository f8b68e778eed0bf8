"""Draft email replies to questions that contain an email address. No email is sent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.functions.text import normalized
from civicstats.operators.joins import never_broadcast
from civicstats.plans.answers import build_answers
from civicstats.plans.questions import labelled_questions
from civicstats.sources.scratch import materialize
from civicstats.sources.store import Store

__all__ = ["answer_email_outbox"]

DESK_ADDRESSES = tuple(f"desk{number}@office.example" for number in range(1, 11))
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9-]+(?:\.[a-z0-9-]++)++"
EMAIL_KEY = ["question_id", "recipient"]
# Answer columns included in a draft, mapped to their table headings.
HEADINGS = {
    "source": "出典",
    "measure": "指標",
    "stat_year": "年",
    "stat_month": "月",
    "label": "区分",
    "amount": "値",
    "answer": "内容",
}
HTML_TEMPLATE = (
    '<!DOCTYPE html><html lang="ja"><head><meta charset="utf-8"><title>%1$s</title></head>'
    '<body><h1>%1$s</h1><p>%2$s</p><table border="1"><tr>%3$s</tr>%4$s</table></body></html>'
)
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "<br>"}


def answer_email_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed: tuple[str, ...] = DESK_ADDRESSES,
    store_dir: str | None = None,
) -> DataFrame:
    """Build HTML drafts for manual review from the answers to questions that contain email addresses.

    Returns one row per question and recipient. The status is ``refused`` if the recipient is not in ``allowed``,
    ``no_answer`` if nothing was found, and otherwise ``draft``, with the full answer rendered as a table. Drafts are
    appended to ``outbox`` and refusals to ``refused_recipients``. Both writes are idempotent across reruns.
    """
    store = Store(spark, store_dir)
    questions = labelled_questions(spark, data_dir)
    recipients = F.array_distinct(
        F.regexp_extract_all(normalized("question"), F.lit(EMAIL_PATTERN), 0)
    )
    questions = materialize(
        questions.withColumn("recipients", recipients).filter(F.size("recipients") > 0),
        "questions",
    )
    emails = questions.join(
        never_broadcast(_render_answer_tables(build_answers(questions, data_dir))),
        "question_id",
        "left",
    )
    emails = emails.withColumn("recipient", F.explode("recipients")).fillna(
        0, ["answer_rows"]
    )

    is_allowed = F.col("recipient").isin([address.lower() for address in allowed])
    status = (
        F.when(~is_allowed, "refused")
        .when(F.col("answer_rows") == 0, "no_answer")
        .otherwise("draft")
    )
    subject = F.format_string(
        "ご質問 %d への回答（%d件）", "question_id", "answer_rows"
    )
    header = F.lit("".join(f"<th>{heading}</th>" for heading in HEADINGS.values()))
    body = F.format_string(
        HTML_TEMPLATE, subject, _escape_html(F.col("question")), header, "table_rows"
    )
    draft_columns = (
        F.when(status == "draft", column).alias(name)
        for name, column in (("subject", subject), ("body_html", body))
    )
    emails = materialize(
        emails.select(
            *EMAIL_KEY, status.alias("status"), "answer_rows", *draft_columns
        ),
        "mails",
    )

    _insert_if_absent(store, "outbox", emails.filter("status = 'draft'").drop("status"))
    _insert_if_absent(
        store,
        "refused_recipients",
        emails.filter("status = 'refused'").select(EMAIL_KEY),
    )
    return emails


def _render_answer_tables(answers: DataFrame) -> DataFrame:
    """Return each answered question's ``answer_rows`` count and HTML ``table_rows``, with numeric answers first."""
    answers = answers.filter("kind != 'none'").withColumn(
        "amount", F.expr("format_number(amount, '#,##0.######')")
    )
    cells = (_escape_html(F.coalesce(name, F.lit(""))) for name in HEADINGS)
    row = F.format_string(
        "<tr>" + "<td>%s</td>" * len(HEADINGS) + "</tr>", *cells
    ).alias("row")
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("kind", (-F.col("score")).alias("order"), row))
    )["row"]
    aggregations = F.count("*").alias("answer_rows"), F.array_join(
        sorted_rows, ""
    ).alias("table_rows")
    return answers.groupBy("question_id").agg(*aggregations)


def _escape_html(text: Column) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(HTML_ESCAPES[char])),
        HTML_ESCAPES,
        text,
    )


def _insert_if_absent(store: Store, table_name: str, emails: DataFrame) -> None:
    store.append(
        table_name,
        (
            emails.join(store.read(table_name), EMAIL_KEY, "left_anti")
            if store.has(table_name)
            else emails
        ),
    )
    store.defragment(table_name)
