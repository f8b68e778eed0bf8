"""Answer a batch of free-text questions with statistical figures and document passages."""

from __future__ import annotations

import re
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstats.functions.asked_periods import (
    is_asked_period,
    mentioned_periods,
    names_a_month,
    recent_years,
)
from civicstats.functions.json_text import typed_literal
from civicstats.functions.periods import is_month, is_year, to_month_index
from civicstats.functions.text import is_blank, normalized
from civicstats.functions.vectors import embedding_validation_error
from civicstats.operators.joins import lookup, never_broadcast
from civicstats.operators.partitioning import co_locate
from civicstats.operators.questions import tag_synonyms
from civicstats.operators.routing import route_questions, train_router
from civicstats.operators.semantic import (
    MEMBER_SLOTS,
    aggregate_cells,
    fact_cells,
    get_non_additive_dimensions,
)
from civicstats.plans.questions import labelled_questions
from civicstats.plans.search import (
    ChunkSource,
    current_chunks,
    meaning_matches,
    with_chunk_text,
    wording_matches,
)
from civicstats.plans.series import MONTHS_PER_YEAR, RECENT_MONTHS
from civicstats.plans.verified import (
    MONTHLY,
    OWN,
    REPORT_KEY,
    REPORTS,
    WHOLE,
    match_questions_to_reports,
    compute_report_metrics,
)
from civicstats.sources.concurrency import run_concurrently
from civicstats.sources.model import SemanticModel, read_model_with_flags
from civicstats.sources.scratch import materialize, new_scratch_path
from civicstats.sources.tables import read_table

__all__ = ["answer_questions"]

NO_RESULTS_MESSAGE = "該当する統計や文書は見つかりませんでした。"
# Display titles for verified report measures. A generic amount falls back to the title of its query.
TITLES = {
    "population_recent": "人口",
    "population": "人口",
    "avg_population": "平均人口",
    "population_change": "人口の前月差",
    "births": "出生数",
    "deaths": "死亡数",
    "tram_recent": "路面電車の乗車人数",
    "riders": "路面電車の乗車人数",
    "tram_riders": "路面電車の乗車人数",
    "total_riders": "路面電車の乗車人数",
    "pass_riders": "定期の乗車人数",
    "non_pass_riders": "定期外の乗車人数",
    "pass_pct": "定期の割合（%）",
    "revenue": "乗車料収入（円）",
    "airport_passengers": "空港の乗降客数",
    "fire_cases": "火災件数",
    "fire_damage": "火災の損害額（円）",
    "accidents": "交通事故件数",
    "road_deaths": "交通事故の死者数",
    "museum_visitors": "博物館の入館者数",
    "zoo_visitors": "動物園の入園者数",
    "tonnes": "ごみの収集量（t）",
    "waste_tonnes": "ごみの収集量（t）",
    "yen": "家計の支出（円）",
    "vacancy_recent": "有効求人倍率",
}

BREAKDOWNS = ("stat_month", *MEMBER_SLOTS)
REQUEST_KEY = ["org_code", "fact", *(f"by_{slot}" for slot in BREAKDOWNS)]


class _SharedFigures(NamedTuple):
    """Shared ``figures``, the periods each question requests (``asked``), and the ``key`` that joins them.

    An organisation's answer rows scale as questions times dimension members, so they are never materialized, sorted
    or shuffled.
    """

    figures: DataFrame
    asked: DataFrame
    key: list[str]

    def answers(self, tools: DataFrame) -> DataFrame:
        """Return one row per question and requested figure."""
        routed_requests = never_broadcast(self.asked.join(tools, "question_id"))
        question_figures = lookup(self.figures, routed_requests, self.key, "inner")
        return question_figures.select(
            "question_id", "org_code", "tool", F.lit("figure").alias("kind"), "piece.*"
        )


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question from its own organisation's statistics, documents or both.

    The result has one row per answer part. A question that closely matches a verified query gets that report's
    figures. Otherwise, a ``figure`` is a fact mentioned in the question, broken down by month or category if requested.
    Explicit years, months or ranges select all figures for exactly those periods, even outside a report's default
    range. Relative ranges such as "the last three years" end at the latest available figure. A ``passage`` is one of
    the nearest chunks, subject to the question's filters and ``max_results``. Passages are returned when the question
    is routed to documents or has no figures. A question with neither gets a single row of kind ``none``.
    """
    return build_answers(labelled_questions(spark, data_dir), data_dir)


def build_answers(questions: DataFrame, data_dir: str) -> DataFrame:
    """Answer distinct ``questions`` as in :func:`answer_questions`. Each answer is independent of the rest of the batch."""
    spark = questions.sparkSession
    model = read_model_with_flags(spark, data_dir)
    training_questions = labelled_questions(spark, data_dir).dropna(subset="tool_label")
    parsed_questions = materialize(
        _with_periods(questions.withColumn("text", normalized("question"))), "questions"
    )
    steps = {
        "tools": lambda: route_questions(
            parsed_questions, materialize(train_router(training_questions), "router")
        ),
        "matches": lambda: _with_report_span(
            match_questions_to_reports(parsed_questions, model)
        ),
        "requests": lambda: _build_requests(
            _with_mentions(parsed_questions, model), model
        ),
    }
    tools, report_matches, requests = run_concurrently(
        spark, steps, lambda name: materialize(steps[name](), name)
    ).values()

    staging_dir = _stage_requested_statistics(report_matches, requests, model, data_dir)
    report_figures = _compute_report_figures(report_matches, staging_dir)
    requests = requests.join(
        report_figures.asked.select("question_id").distinct(),
        "question_id",
        "left_anti",
    )
    fact_figures = _compute_requested_figures(
        materialize(requests, "requests"),
        read_table(spark, staging_dir, "stat_rows"),
        model,
    )

    tools = tools.withColumnRenamed("predicted_tool", "tool")
    answered_ids = (
        report_figures.asked.select("question_id")
        .union(fact_figures.asked.select("question_id"))
        .distinct()
    )
    answered_ids = answered_ids.withColumn("has_figures", F.lit(True))
    routed_questions = parsed_questions.join(tools, "question_id").join(
        answered_ids, "question_id", "left"
    )
    retrieval_questions = routed_questions.filter(
        "tool = 'documents' OR has_figures IS NULL"
    )
    passages = _retrieve_passages(
        materialize(retrieval_questions, "open"),
        read_table(spark, data_dir, "chunk_changes"),
    )

    text_answers = routed_questions.select(
        "question_id", "org_code", "tool", "has_figures"
    )
    text_answers = text_answers.join(never_broadcast(passages), "question_id", "left")
    text_answers = text_answers.filter("kind IS NOT NULL OR has_figures IS NULL").drop(
        "has_figures"
    )
    answer_parts = (
        report_figures.answers(tools),
        fact_figures.answers(tools),
        text_answers.fillna({"kind": "none", "answer": NO_RESULTS_MESSAGE}),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), answer_parts
    )


def _with_periods(questions: DataFrame) -> DataFrame:
    """Parse explicit ``periods`` from each question's ``text``, falling back to ``recent_years`` if there are none."""
    parsed_questions = questions.withColumn("periods", mentioned_periods(F.col("text")))
    return parsed_questions.withColumn(
        "recent_years", F.when(F.size("periods") == 0, recent_years(F.col("text")))
    )


def _with_report_span(report_matches: DataFrame) -> DataFrame:
    """Return the questions matched to a report, with the report ``span`` that each requires."""
    is_monthly = F.col("source").isin(
        [name for name, report in REPORTS.items() if report.limits]
    )
    # Monthly reports already cover "the last two years" by definition.
    lookback_years = F.when(
        ~is_monthly | (F.col("recent_years") * MONTHS_PER_YEAR != RECENT_MONTHS),
        F.col("recent_years"),
    )
    has_period_filter = (F.size("periods") > 0) | lookback_years.isNotNull()
    span = (
        F.when(is_monthly & has_period_filter, WHOLE)
        .when(names_a_month(), MONTHLY)
        .otherwise(OWN)
        .alias("span")
    )
    return report_matches.select(
        "question_id",
        "org_code",
        "source",
        "periods",
        lookback_years.alias("recent_years"),
        span,
    )


def _stage_requested_statistics(
    report_matches: DataFrame, requests: DataFrame, model: SemanticModel, data_dir: str
) -> str:
    """Stage each organisation's requested series in a single scan of ``stat_rows`` and return the staging directory."""
    spark = report_matches.sparkSession
    map_type = "map<string, array<string>>"
    report_series = typed_literal(
        {name: report.series for name, report in REPORTS.items()}, map_type
    )[F.col("source")]
    fact_series = typed_literal(
        {fact.entry_name: [fact.series] for fact in model.of_kind("fact")}, map_type
    )[F.col("fact")]
    requested_series = report_matches.select(
        "org_code", F.explode(report_series)
    ).union(requests.select("org_code", F.explode(fact_series)))
    requested_series = requested_series.toDF("org_code", "series").distinct()
    rows = read_table(spark, data_dir, "stat_rows").drop("loaded_at")
    staging_dir = new_scratch_path(spark, "asked")
    lookup(rows, requested_series, requested_series.columns, "left_semi").write.parquet(
        f"{staging_dir}/stat_rows.parquet", partitionBy="series"
    )
    return staging_dir


def _with_mentions(questions: DataFrame, model: SemanticModel) -> DataFrame:
    """Add the ``facts`` and ``dimensions`` mentioned in each question. A metric resolves to the fact it sums."""
    fact_by_slot = {
        (fact.series, fact.slot): fact.entry_name for fact in model.of_kind("fact")
    }
    fact_by_entry = {
        metric.entry_name: fact_by_slot.get((metric.series, metric.slot))
        for metric in model.of_kind("metric")
    }
    fact_by_entry |= {
        fact.entry_name: fact.entry_name for fact in model.of_kind("fact")
    }
    fact = typed_literal(fact_by_entry, "map<string, string>")[F.col("entry_name")]
    tags = tag_synonyms(
        questions.withColumn("question", F.col("text")),
        model.of_kind("dimension", "fact", "metric"),
    )
    tags = tags.groupBy("question_id").agg(
        F.collect_set(
            F.when(fact.isNotNull(), F.struct(fact.alias("fact"), "series", "synonym"))
        ).alias("tags"),
        F.collect_set(
            F.when(F.col("entry_kind") == "dimension", F.col("entry_name"))
        ).alias("dimensions"),
    )
    subject_keywords = typed_literal(
        _extract_subject_keywords(model), "map<string, array<string>>"
    )

    def is_longest_match(tag: Column) -> Column:
        """Check that the synonym is not a substring of a longer match, such as "riders" in "tram riders"."""
        return ~F.exists(
            "tags",
            lambda other: other.synonym.contains(tag.synonym)
            & (other.synonym != tag.synonym),
        )

    def is_series_mentioned(tag: Column) -> Column:
        """Check whether the question identifies the tag's series by a subject keyword or an unambiguous synonym."""
        is_ambiguous = F.exists(
            "tags",
            lambda other: (other.synonym == tag.synonym) & (other.series != tag.series),
        )
        return ~is_ambiguous | F.exists(
            subject_keywords[tag.series],
            lambda keyword: F.contains("question", keyword),
        )

    def is_relevant(tag: Column) -> Column:
        """Resolve an ambiguous synonym, such as "cases", to the mentioned series, or to all candidates if none is mentioned."""
        candidate_series = F.filter("tags", lambda other: other.synonym == tag.synonym)[
            "series"
        ]
        is_disambiguated = F.arrays_overlap(candidate_series, "named")
        return F.array_contains("named", tag.series) | ~is_disambiguated

    tagged = questions.join(tags, "question_id", "left").withColumn(
        "tags", F.filter("tags", is_longest_match)
    )
    tagged = tagged.withColumn("named", F.filter("tags", is_series_mentioned)["series"])
    resolved_facts = F.array_distinct(F.filter("tags", is_relevant)["fact"])
    return tagged.withColumn("facts", resolved_facts).drop("tags", "named")


def _get_subject(model: SemanticModel, series: str | None) -> str:
    return (model.table_description(series) or "統計").partition("。")[0]


def _extract_subject_keywords(model: SemanticModel) -> dict[str, list[str]]:
    """Map each series to the nouns before the first の in its description, e.g. 火災 in 火災の月報."""
    return {
        name: re.findall("[^と]+", _get_subject(model, name).partition("の")[0])
        for name in model.by_series("fact")
    }


def _build_requests(questions: DataFrame, model: SemanticModel) -> DataFrame:
    """Return one row per question and fact, with the ``REQUEST_KEY`` columns, ``periods`` and ``recent_years``."""
    dimensions = model.by_series("dimension")
    group_dimensions = F.concat(
        "dimensions",
        typed_literal(
            [entry.entry_name for entry in get_non_additive_dimensions(model)],
            "array<string>",
        ),
    )
    breakdowns = {}
    for slot in BREAKDOWNS:
        dimensions_by_fact = {
            fact.entry_name: [
                entry.entry_name
                for entry in dimensions.get(fact.series, [])
                if entry.slot == slot
            ]
            for fact in model.of_kind("fact")
        }
        candidates = typed_literal(dimensions_by_fact, "map<string, array<string>>")[
            F.col("fact")
        ]
        breakdowns[f"by_{slot}"] = F.arrays_overlap(candidates, group_dimensions)
        if slot == "stat_month":
            breakdowns["by_stat_month"] |= names_a_month() & (F.size(candidates) > 0)
    requests = questions.withColumn("fact", F.explode("facts")).withColumns(breakdowns)
    return requests.select("question_id", *REQUEST_KEY, "periods", "recent_years")


def _compute_requested_figures(
    requests: DataFrame, rows: DataFrame, model: SemanticModel
) -> _SharedFigures:
    """Compute the figures once per distinct request so that questions can share them."""
    facts = model.of_kind("fact")
    cells = fact_cells(rows.drop("loaded_at").filter(is_year()), facts)
    cells = lookup(
        cells, requests.select(REQUEST_KEY).distinct(), ["org_code", "fact"], "inner"
    )
    cells = co_locate(
        cells.filter(~F.col("by_stat_month") | is_month()),
        *REQUEST_KEY,
        "stat_year",
        "stat_month",
    )
    figures = aggregate_cells(cells, model, [*REQUEST_KEY, "stat_year"])

    titles = {
        fact.entry_name: f"{_get_subject(model, fact.series)}の「{fact.source_name or fact.short_name}」"
        for fact in facts
    }
    columns = {
        "source": F.col("fact"),
        "measure": F.lit("amount"),
        "label": F.nullif(F.concat_ws("・", *MEMBER_SLOTS), F.lit("")),
        "title": typed_literal(titles, "map<string, string>")[F.col("fact")],
        "remark": F.when(
            F.col("months").between(2, 11), F.format_string("（%dか月分）", "months")
        ),
    }
    return _materialize_shared_figures(
        figures.withColumns(columns), requests, REQUEST_KEY
    )


def _compute_report_figures(report_matches: DataFrame, data_dir: str) -> _SharedFigures:
    titles = typed_literal(TITLES, "map<string, string>")
    title = F.coalesce(titles[F.col("measure")], titles[F.col("source")], "measure")
    columns = {"label": F.col("member1"), "title": title, "remark": F.lit("")}
    return _materialize_shared_figures(
        compute_report_metrics(report_matches, data_dir).withColumns(columns),
        report_matches,
        REPORT_KEY,
    )


def _materialize_shared_figures(
    figures: DataFrame, questions: DataFrame, key: list[str]
) -> _SharedFigures:
    """Materialize figures with a non-null amount and select each question's periods from those available for its ``key``."""
    # Joining on a struct rather than its fields is null-safe, which matters when the month is null.
    period = F.struct("stat_year", "stat_month").alias("dated")
    figures = materialize(
        figures.filter("amount IS NOT NULL").select(
            *key, period, _format_answer_part()
        ),
        "figures",
    )
    available_periods = materialize(figures.select(*key, "dated").distinct(), "periods")
    matched_periods = (
        lookup(questions, never_broadcast(available_periods), key, "inner")
        .select("*", "dated.*")
        .filter(is_asked_period())
    )
    # At this point each question has one row per period, regardless of the number of dimension members.
    month_index = F.coalesce(
        to_month_index(), F.col("stat_year").cast("int") * MONTHS_PER_YEAR
    )
    matched_periods = matched_periods.withColumn(
        "age",
        F.max(month_index).over(Window.partitionBy("question_id", *key)) - month_index,
    )
    requested_periods = matched_periods.filter(
        f"recent_years IS NULL OR age < recent_years * {MONTHS_PER_YEAR}"
    )
    return _SharedFigures(
        figures,
        materialize(requested_periods.select("question_id", *key, "dated"), "wanted"),
        [*key, "dated"],
    )


def _format_answer_part() -> Column:
    """Build the ``piece`` struct for a figure, including an answer sentence that uses its ``title`` and ``remark``."""
    sentence = F.concat_ws(
        "",
        "title",
        F.concat(F.lit("（"), "label", F.lit("）")),
        F.lit("は、"),
        F.coalesce(
            F.regexp_replace("stat_month", "-0?(.+)", "年$1月"),
            F.concat("stat_year", F.lit("年")),
        ),
        F.format_string("に%sでした", F.expr("format_number(amount, '#,##0.##')")),
        "remark",
        F.lit("。"),
    )
    return F.struct(
        sentence.alias("answer"),
        "source",
        "measure",
        F.coalesce("stat_month", "stat_year").alias("period"),
        "stat_year",
        "stat_month",
        "label",
        "amount",
    ).alias("piece")


def _retrieve_passages(questions: DataFrame, changes: DataFrame) -> DataFrame:
    """Retrieve non-blank chunks by semantic search, falling back to lexical search if a question has no valid embedding."""
    source = ChunkSource(
        current_chunks(changes).filter(~is_blank("chunk_text")), changes
    )
    has_valid_embedding = embedding_validation_error().isNull()
    semantic_matches = meaning_matches(
        questions.filter(has_valid_embedding), source, "change_id"
    )
    lexical_matches = wording_matches(
        questions.filter(~has_valid_embedding), source, "change_id"
    )
    return with_chunk_text(
        semantic_matches.unionByName(lexical_matches), source
    ).select(
        "question_id",
        F.lit("passage").alias("kind"),
        F.col("chunk_text").alias("answer"),
        F.col("chunk_id").alias("source"),
        "score",
    )
