import json

import pytest
from pyspark.sql import functions as F

from civicstats.operators import descriptions
from civicstats.plain_sql import duckdb_sql
from civicstats.plans import catalog, live_catalog
from civicstats.sources.spark_catalog import (
    apply_comments,
    get_or_create_store_database,
)
from tests.brute_force import WHITESPACE
from tests.support import read_rows, collect_dicts, run_sql, collect_tuples, write_table


@pytest.fixture
def small_catalog(spark, tmp_path):
    tables = [
        (1, "DONE", "kept"),
        (2, "GAPS", "kept"),
        (3, "BROKEN", None),
        (4, "BARE", " "),
    ]
    fields = {"table_schema": "PUBLIC", "table_type": "BASE TABLE"}
    rows = [
        {"table_id": table_id, "table_name": name, "table_comment": text, **fields}
        for table_id, name, text in tables
    ]
    write_table(tmp_path, "catalog_tables", rows)
    columns = [
        (1, 1, "a", "kept"),
        (2, 1, "a", "kept"),
        (2, 2, "b", ""),
        (2, 3, "c", None),
        (3, 1, "a", None),
    ]
    field_names = ("table_id", "ordinal_position", "column_name", "column_comment")
    return write_table(
        tmp_path,
        "catalog_columns",
        [dict(zip(field_names, column)) for column in columns],
    )


def test_custom_models_fill_only_missing_comments_and_failures_are_reported(
    spark, small_catalog, store
):
    def fake_model(request):
        table = json.loads(request)
        if table["table_name"] == "BROKEN":
            raise ConnectionError
        names = [column["name"].upper() for column in table["columns"]] + ["ghost"]
        columns = [{"name": name, "description": f"about {name}"} for name in names]
        return json.dumps({"TABLE": [{"description": "a table"}], "COLUMNS": columns})

    def run_job():
        return catalog.describe_database(
            spark,
            small_catalog,
            describer=descriptions.model_describer(fake_model),
            translator=descriptions.model_translator(
                {"a table": "表", "about B": "乙"}.__getitem__
            ),
            store_dir=store.root,
        )

    expected = [
        (1, "skipped", 0, 0, 0, "kept"),
        (2, "ok", 0, 2, 1, "kept"),
        (3, "error", 0, 0, 0, None),
        (4, "ok", 1, 0, 1, "表"),
    ]
    assert collect_tuples(run_job()) == expected == collect_tuples(run_job())
    assert collect_tuples(
        store.read("comments").filter("table_id = 2"), "ordinal_position", "comment"
    ) == [
        (0, "kept"),
        (1, "kept"),
        (2, "乙"),
        (3, "about C"),
    ]
    assert collect_tuples(
        store.read("description_replies").dropna(subset="reply"), "table_id"
    ) == [(2,), (4,)]
    report = collect_tuples(store.read("description_report"), "table_id", "level")
    assert report == [(2, "warning"), (3, "error"), (4, "warning")]


def test_overwrite_stores_translated_descriptions(spark, odd_dir, store):
    catalog.describe_database_overwrite(spark, odd_dir, store_dir=store.root)
    translations = {
        row["source_text"]: row["target_text"]
        for row in read_rows(odd_dir, "translation_memory")
    }
    expected = {}
    for row in run_sql(duckdb_sql("merge_comments"), odd_dir):
        text = row["overwritten_comment"]
        expected[row["table_id"], row["ordinal_position"]] = (
            (text or "").strip(WHITESPACE) and translations.get(text) or text
        )
    stored = collect_tuples(
        store.read("comments").filter("ordinal_position > 0"),
        "table_id",
        "ordinal_position",
        "comment",
    )
    assert {
        (table_id, position): text for table_id, position, text in stored
    } == expected


def test_blank_texts_are_not_sent_to_translator(spark, odd_dir):
    seen = []

    def translator(texts_df):
        seen.extend(text for (text,) in collect_tuples(texts_df))
        return texts_df.withColumn("target_text", F.upper("source_text"))

    actual = collect_tuples(
        catalog.translate_descriptions(spark, odd_dir, translator=translator),
        "source_text",
        "result_text",
    )
    assert (" ", " ") in actual and ("five", "FIVE") in actual
    assert len(seen) == len(set(seen)) and all(text.strip(WHITESPACE) for text in seen)


def test_drafts_cover_exactly_the_undocumented_objects(spark, data_dir, store):
    undocumented = {
        row["table_id"]: row["table_name"]
        for row in run_sql(duckdb_sql("undocumented_objects"), data_dir)
    }
    expected = [(table_id, "table", 0, name) for table_id, name in undocumented.items()]
    for column in read_rows(data_dir, "catalog_columns"):
        if column["table_id"] in undocumented:
            expected.append(
                (
                    column["table_id"],
                    "column",
                    column["ordinal_position"],
                    column["column_name"],
                )
            )
    drafts = collect_tuples(
        catalog.generate_descriptions(spark, data_dir, store_dir=store.root)
    )
    assert [draft[:-1] for draft in drafts] == sorted(expected)
    assert all(
        name in description and "not described" not in description
        for *_, name, description in drafts
    )
    replies = dict(collect_tuples(store.read("drafted_replies")))
    assert replies.keys() == undocumented.keys()
    assert all(
        json.loads(reply).keys() == {"TABLE", "COLUMNS"} for reply in replies.values()
    )


def test_drafts_ignore_unknown_columns_and_use_placeholders_for_omitted_ones(
    spark, small_catalog
):
    reply = json.dumps(
        {
            "COLUMNS": [
                {"name": "b", "description": "about b"},
                {"name": "ghost", "description": "boo"},
            ]
        }
    )
    describer = descriptions.model_describer(lambda _: reply)
    drafts_df = catalog.generate_descriptions(spark, small_catalog, describer=describer)
    actual = dict(
        collect_tuples(drafts_df.filter("table_id = 2"), "target_name", "description")
    )
    assert actual == {
        "b": "about b",
        **{name: f"{name} is not described yet." for name in ("GAPS", "a", "c")},
    }


def test_rejected_entries_and_unreadable_replies_are_reported(spark, odd_dir, store):
    validated_df = catalog.validate_descriptions(spark, odd_dir, store_dir=store.root)
    readable_ids = {
        row["reply_id"] for row in run_sql(duckdb_sql("readable_replies"), odd_dir)
    }
    unreadable_ids = {
        row["reply_id"] for row in read_rows(odd_dir, "description_replies")
    } - readable_ids
    rejected = collect_tuples(
        validated_df.filter("verdict != 'accepted'"), "reply_id", "verdict"
    )
    expected = sorted(
        rejected + [(reply_id, "unreadable_reply") for reply_id in unreadable_ids]
    )
    assert (
        collect_tuples(store.read("validation_report"), "reply_id", "verdict")
        == expected
    )


def test_merge_comments_stores_filled_comments(spark, odd_dir, store):
    catalog.merge_comments(spark, odd_dir, store_dir=store.root)
    merged_df = catalog.merge_comments(spark, odd_dir, store_dir=store.root)
    key = ("table_id", "ordinal_position")
    assert collect_tuples(
        store.read("column_comments"), *key, "column_comment"
    ) == collect_tuples(merged_df, *key, "filled_comment")
    assert store.read("column_comments").columns == [
        *key,
        "column_name",
        "column_comment",
    ]


def test_semantic_model_comments_round_trip_through_catalog(spark, data_dir, store):
    entries = sorted(
        read_rows(data_dir, "semantic_model"), key=lambda entry: entry["entry_name"]
    )
    rows = read_rows(data_dir, "stat_rows")
    columns = [
        "org_code",
        "stat_year",
        "stat_month",
        "member1",
        "member2",
        "value1",
        "value2",
        "value3",
    ]
    expected = []
    modelled_series = {
        entry["series"] for entry in entries if entry["entry_kind"] == "table"
    }
    for series in modelled_series & {row["series"] for row in rows}:
        series_entries = [entry for entry in entries if entry["series"] == series]
        for position, column in enumerate([None, *columns]):
            kinds = ("dimension", "fact") if column else ("table",)
            matches = [
                entry
                for entry in series_entries
                if entry["entry_kind"] in kinds and column in (None, entry["slot"])
            ]
            text = matches[0]["description"] if matches else None
            expected.append((series, position, column, text or None))
    assert collect_tuples(
        live_catalog.catalog_comments_apply(spark, data_dir, store_dir=store.root)
    ) == sorted(expected)
    saved = collect_tuples(
        spark.table(f"{get_or_create_store_database(store)}.population")
    )
    assert saved == collect_tuples(
        spark.read.parquet(f"{data_dir}/stat_rows.parquet").filter(
            "series = 'population'"
        ),
        *columns,
    )


def test_rerun_overwrites_series_rows(spark, tmp_path, store):
    write_table(
        tmp_path,
        "semantic_model",
        [{"entry_name": "zoo", "entry_kind": "table", "series": "zoo"}],
    )
    for value in ("old", "new"):
        folder = write_table(
            tmp_path, "stat_rows", [{"series": "zoo", "value1": value}]
        )
        live_catalog.catalog_comments_apply(spark, folder, store_dir=store.root)
        assert collect_tuples(
            spark.table(f"{get_or_create_store_database(store)}.zoo"), "value1"
        ) == [(value,)]


def comments(spark, database, *rows):
    qualified_rows = [
        (f"{database}.{table}", column, text) for table, column, text in rows
    ]
    return spark.createDataFrame(
        qualified_rows, "full_name string, column_name string, comment string"
    )


def test_failed_comment_does_not_block_other_comments(spark, store):
    database = get_or_create_store_database(store)
    spark.range(1).write.saveAsTable(f"{database}.numbers")
    comments_df = comments(
        spark,
        database,
        ("missing", None, "x"),
        ("numbers", "missing", "x"),
        ("numbers", "id", "it's"),
    )
    assert collect_tuples(apply_comments(comments_df), "column_name", "level") == [
        (None, "error"),
        ("missing", "warning"),
    ]
    assert spark.catalog.listColumns(f"{database}.numbers")[0].description == "it's"


def test_column_comments_are_applied_in_one_statement(spark, store, monkeypatch):
    database = get_or_create_store_database(store)
    names = [f"c{i}" for i in range(40)]
    spark.sql(
        f"CREATE TABLE {database}.wide ({' INT, '.join(names)} INT) USING parquet"
    )
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda query, *args: statements.append(query) or original_sql(query, *args),
    )
    assert (
        collect_tuples(
            apply_comments(
                comments(
                    spark,
                    database,
                    *(("wide", name, f"about {name}") for name in names),
                )
            )
        )
        == []
    )
    assert len(statements) == 1
    fields = spark.table(f"{database}.wide").schema
    assert [field.metadata["comment"] for field in fields] == [
        f"about {name}" for name in names
    ]


def test_document_catalog_covers_all_schemas_of_a_database(spark, store):
    database = get_or_create_store_database(store)
    views_db = get_or_create_store_database(store, "__views")
    spark.sql(
        f"CREATE TABLE {database}.`2024` USING parquet AS SELECT '2020' AS `年度`, id AS `人数【人】` FROM range(3)"
    )
    spark.sql(
        f"CREATE TABLE {database}.unused (a STRING COMMENT 'kept', b STRING) USING parquet"
    )
    spark.sql(f"CREATE VIEW {views_db}.years AS SELECT `年度` FROM {database}.`2024`")
    spark.sql(
        f"CREATE VIEW {views_db}.zero AS SELECT raise_error('unreadable') IS NULL AS x FROM {database}.`2024`"
    )
    result_df = live_catalog.document_catalog(
        spark, database, use_data=True, store_dir=store.root
    )
    assert collect_tuples(
        result_df, "table_name", "status", "tbl_updated", "cols_updated", "warnings"
    ) == [
        ("2024", "ok", 1, 2, 0),
        ("unused", "ok", 1, 1, 0),
        ("years", "ok", 1, 0, 0),
        ("zero", "error", 0, 0, 0),
    ]
    assert collect_tuples(store.read("documentation_totals")) == [(4, 4, 0, 1, 3, 3, 0)]
    assert spark.catalog.getTable(f"{views_db}.years").description.startswith(
        "1列、3行の表。"
    )
    assert (
        "最小は0、最大は2。"
        in spark.catalog.listColumns(f"{database}.`2024`")[1].description
    )
    assert spark.catalog.listColumns(f"{database}.unused")[0].description == "kept"

    spark.sql(f"DROP VIEW {views_db}.zero")
    assert (
        collect_tuples(
            live_catalog.document_catalog(spark, database, use_data=True), "status"
        )
        == [("skipped",)] * 3
    )
    live_catalog.document_catalog(spark, database, overwrite=True)
    assert (
        spark.catalog.listColumns(f"{database}.unused")[0].description
        == "Column a holds a value as published."
    )


def test_published_series_are_documented_from_their_rows(spark, tmp_path):
    fact = {
        "entry_name": "zoo.days",
        "entry_kind": "fact",
        "series": "Zoo/1",
        "slot": "value1",
        "description": "it's",
    }
    blank_fact = {
        **fact,
        "entry_name": "zoo.blank",
        "slot": "value2",
        "description": " ",
    }
    write_table(tmp_path, "semantic_model", [fact, blank_fact])
    footnote = " '\\\"${x}\n" * 20
    cells = [(footnote, "b", "1"), (footnote, "a", "1"), ("2020", " ", "2")]
    rows = [
        {"series": "Zoo/1", "stat_year": year, "member1": member, "value1": value}
        for year, member, value in cells
    ]
    actual = collect_dicts(
        live_catalog.document_database(spark, write_table(tmp_path, "stat_rows", rows))
    )
    assert sorted(
        (row["schema_name"], row["ordinal_position"], row["action"], row["evidence"])
        for row in actual
    ) == [
        *(
            ("raw", position, "filled", evidence)
            for position, evidence in enumerate(["3", "A", footnote, None, "a", None])
        ),
        ("raw", 6, "kept", "1"),
        ("raw", 7, "filled", None),
        ("raw", 8, "filled", None),
        ("reporting", 0, "filled", "3"),
    ]
    for row in actual:
        expected_parts = (
            ["it's"]
            if row["action"] == "kept"
            else [row["column_name"] or "の表", row["evidence"] or ""]
        )
        assert row["series"] == "Zoo/1" and all(
            part in row["comment_text"] for part in expected_parts
        )
