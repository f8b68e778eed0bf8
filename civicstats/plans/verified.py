"""Answer questions with the reports that the semantic model lists as verified queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from civicstats.operators.joins import lookup
from civicstats.operators.questions import match_verified_queries
from civicstats.plans import comparisons, reports
from civicstats.plans.search import deduplicate_questions
from civicstats.sources.concurrency import run_concurrently
from civicstats.sources.model import SemanticModel, read_model
from civicstats.sources.scratch import materialize
from civicstats.sources.tables import read_table

__all__ = ["question_verified_answers"]

MIN_SIMILARITY = 0.65
# Report time spans: the report's default, its full history, or its full history at monthly grain.
OWN, WHOLE, MONTHLY = "own", "whole", "monthly"
NO_LIMIT = 2**31 - 2


class Report(NamedTuple):
    """A report job and the ``series`` that it reads.

    For monthly reports, ``limits`` names the job option that restricts the output to the latest months.
    """

    job: Callable[..., DataFrame]
    series: list[str]
    limits: str | None = None

    def run(self, spark: SparkSession, data_dir: str, span: str) -> DataFrame:
        """Run the report for the given time span."""
        span_options = (
            {self.limits: NO_LIMIT} if self.limits else {"by_month": span == MONTHLY}
        )
        rows = self.job(spark, data_dir, **({} if span == OWN else span_options))
        return (
            rows.filter(F.col("series").isin(self.series))
            if "series" in rows.columns
            else rows
        )


REPORTS = {
    "population_recent": Report(reports.recent_indicators, ["population"], "limit"),
    "tram_recent": Report(reports.recent_indicators, ["tram"], "limit"),
    "vacancy_recent": Report(reports.recent_indicators, ["jobs"], "limit"),
    "tram_annual": Report(reports.tram_annual, ["tram"]),
    "tram_pass_share": Report(reports.tram_pass_share, ["tram"]),
    "fire_annual": Report(reports.fire_annual, ["fire"]),
    "waste_recent": Report(reports.waste_recent, ["waste"], "months"),
    "spending_by_category": Report(reports.spending_by_category, ["spending"]),
    "museum_zoo_monthly": Report(
        comparisons.museum_zoo_monthly, ["museum", "zoo"], "months"
    ),
    "museum_zoo_annual": Report(comparisons.museum_zoo_annual, ["museum", "zoo"]),
    "population_vitals": Report(
        comparisons.population_vitals, ["population", "vitals"], "months"
    ),
    "tram_vs_airport": Report(
        comparisons.tram_vs_airport, ["tram", "airport"], "months"
    ),
    "fire_vs_accidents": Report(comparisons.fire_vs_accidents, ["fire", "accidents"]),
    "population_vs_waste": Report(
        comparisons.population_vs_waste, ["population", "waste"]
    ),
}
RANK_COLUMNS = ("recency", "spend_rank")
REPORT_KEY = ["org_code", "source", "span"]


def question_verified_answers(
    spark: SparkSession, data_dir: str, *, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Answer each question that matches a verified query with that report's metrics for its organisation.

    Returns one row per question, report row and metric. The report is not filtered by anything else in the question.
    """
    questions = deduplicate_questions(read_table(spark, data_dir, "user_questions"))
    matched_questions = match_questions_to_reports(
        questions, read_model(spark, data_dir), min_similarity
    )
    matched_questions = materialize(
        matched_questions.select(
            "question_id", "org_code", "source", F.lit(OWN).alias("span")
        ),
        "matches",
    )
    answers = join_verified_metrics(matched_questions, data_dir)
    return answers.select(
        "question_id",
        "source",
        "measure",
        "stat_year",
        "stat_month",
        "member1",
        "answer_rank",
        "amount",
    )


def match_questions_to_reports(
    questions: DataFrame, model: SemanticModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the questions that match a verified query in ``REPORTS``, with the report name as ``source``."""
    matches = match_verified_queries(
        questions, model.of_kind("verified_query")
    ).withColumnRenamed("verified_query", "source")
    is_answerable = (F.col("similarity") >= min_similarity) & F.col("source").isin(
        list(REPORTS)
    )
    return questions.join(matches.filter(is_answerable), "question_id")


def join_verified_metrics(matched_questions: DataFrame, data_dir: str) -> DataFrame:
    """Join each question to the metrics for its ``source`` and ``span``, computing each requested pair once."""
    return lookup(
        matched_questions,
        compute_report_metrics(matched_questions, data_dir),
        REPORT_KEY,
        "inner",
    )


def compute_report_metrics(matched_questions: DataFrame, data_dir: str) -> DataFrame:
    """Compute the metrics of each requested report and span for all organisations, keyed by ``REPORT_KEY``."""
    spark = matched_questions.sparkSession
    # The collect is bounded at three spans per report. Always run one report so that empty input still has a schema.
    requests = [
        tuple(row)
        for row in matched_questions.select("source", "span").distinct().collect()
    ] or [("tram_annual", OWN)]

    def build_metrics(report_name: str, span: str) -> DataFrame:
        return _unpivot_report(
            REPORTS[report_name].run(spark, data_dir, span), report_name
        ).withColumn("span", F.lit(span))

    metrics_by_request = run_concurrently(
        spark, requests, lambda request: build_metrics(*request)
    )
    return reduce(DataFrame.union, metrics_by_request.values())


def _unpivot_report(report: DataFrame, report_name: str) -> DataFrame:
    """Unpivot a report to one row per input row and metric, using a schema shared by all reports."""

    def first_column_or_null(data_type: str, *candidates: str) -> Column:
        return next(
            (F.col(column) for column in candidates if column in report.columns),
            F.lit(None),
        ).cast(data_type)

    metrics = [
        field.name
        for field in report.schema
        if isinstance(field.dataType, NumericType) and field.name not in RANK_COLUMNS
    ]
    metric_structs = (
        F.struct(
            F.lit(metric).alias("measure"), F.col(metric).cast("double").alias("amount")
        )
        for metric in metrics
    )
    return report.select(
        "org_code",
        F.lit(report_name).alias("source"),
        "stat_year",
        first_column_or_null("string", "stat_month").alias("stat_month"),
        first_column_or_null("string", "category").alias("member1"),
        first_column_or_null("int", *RANK_COLUMNS).alias("answer_rank"),
        F.inline(F.array(*metric_structs)),
    )
