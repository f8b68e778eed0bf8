import email
import io
import json
from collections import Counter, defaultdict
from urllib.parse import parse_qs, urlsplit
from urllib.request import HTTPSHandler
from urllib.response import addinfourl

import pytest

from civicstats.operators.descriptions import template_describer
from civicstats.plain_sql import duckdb_sql
from civicstats.plans import full_run, ingest, reports
from civicstats.sources.http import HttpFetcher, Response, http_get
from civicstats.sources.manifest import extract_resources
from civicstats.sources.raw_tables import RawTables
from civicstats.sources.tables import read_table
from tests.brute_force import WHITESPACE, CsvFile, latest
from tests.odd_tables import HOST
from tests.support import (
    assert_same_rows,
    executed_plan,
    read_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_table,
)

POSITION_COLUMNS = ("page_id", "package_pos", "resource_pos")


def read_listed_files(data_dir):
    """Yield each CSV resource in listing order, with its table name and the file its URL resolves to, if any."""
    responses = latest(read_rows(data_dir, "portal_downloads"), "fetch_id", "url")
    resources = latest(
        run_sql(duckdb_sql("manifest_resources"), data_dir),
        "page_id",
        *POSITION_COLUMNS,
    )
    table_names = latest(
        run_sql(duckdb_sql("resource_table_names"), data_dir),
        "page_id",
        *POSITION_COLUMNS,
    )
    for position, name_row in sorted(table_names.items()):
        url = (resources[position]["resource_url"] or "").strip(WHITESPACE)
        response = responses.get((url,))
        for _ in range(30):
            if response and response["redirect_to"] is not None:
                response = responses.get((response["redirect_to"],))
        yield {**resources[position], **name_row}, CsvFile.of(response) if url else None


def write_portal(data_dir, resource_names, contents, package="package"):
    """Write portal tables listing the given resources, with downloads supplied as (resource index, content) pairs."""
    resources = [
        {"name": name, "format": "CSV", "url": f"{HOST}/{index}"}
        for index, name in enumerate(resource_names)
    ]
    body = json.dumps(
        {"result": {"results": [{"name": package, "resources": resources}]}}
    )
    write_table(data_dir, "portal_pages", [{"page_id": 1, "body": body}])
    name_map = {"A100": "A100_RIDERS", "駐輪場": "BIKE_PARKS"}
    write_table(
        data_dir,
        "table_name_map",
        [{"name_key": key, "table_name": name} for key, name in name_map.items()],
    )
    downloads = [
        {
            "fetch_id": fetch_id,
            "url": f"{HOST}/{index}",
            "http_status": 200,
            "content": content,
        }
        for fetch_id, (index, content) in enumerate(contents)
    ]
    return write_table(data_dir, "portal_downloads", downloads)


def test_ingest_catalog_and_tables(spark, data_dir, store):
    catalog = ingest.portal_ingest(spark, data_dir, store_dir=store.root)
    expected, loaded = [], {}
    for resource, file in read_listed_files(data_dir):
        status = file.status if file else "NOT_RUN"
        if status == "OK" and not resource["table_name"]:
            status = "ERROR"
        metadata = {
            name: "" if resource[name] is None else resource[name]
            for name in catalog.columns[:-3]
        }
        expected.append(
            {
                **metadata,
                "ingest_status": status,
                "row_count": len(file.rows) if status == "OK" else 0,
            }
        )
        if status == "OK":
            loaded[resource["org_code"], resource["table_name"]] = file
    assert_same_rows(collect_dicts(catalog.drop("ingest_message")), expected)
    errors = collect_tuples(catalog.filter("ingest_status = 'ERROR'"), "ingest_message")
    assert all(0 < len(message) <= 500 for (message,) in errors)

    tables = RawTables(store, ingest.TABLE_KEY)
    expected_rows = [
        (*key, row_no, file.header, cells)
        for key, file in loaded.items()
        for row_no, cells in file.rows.items()
    ]
    assert collect_tuples(
        tables.rows(), *ingest.TABLE_KEY, "row_no", "header", "cells"
    ) == sorted(expected_rows)
    assert collect_tuples(tables.directory(), *ingest.TABLE_KEY) == sorted(loaded)
    counts = Counter(row["ingest_status"] for row in expected)
    attempted_counts = [counts["OK"], counts["ERROR"], counts["SKIP"]]
    assert collect_tuples(store.read("ingest_totals")) == [
        (*attempted_counts, sum(attempted_counts))
    ]


def test_ingest_summary(spark, data_dir, store):
    row_counts = defaultdict(list)
    for resource, file in read_listed_files(data_dir):
        status = file.status if file else "NOT_RUN"
        row_counts[resource["org_code"], status].append(
            len(file.rows) if status == "OK" else 0
        )
    summary = ingest.ingest_summary(spark, data_dir, store_dir=store.root)
    assert collect_tuples(summary) == sorted(
        (*key, len(counts), sum(counts)) for key, counts in row_counts.items()
    )
    for org, *counts, total in collect_tuples(store.read("ingest_totals_by_org")):
        assert counts == [
            len(row_counts[org, status]) for status in ("OK", "ERROR", "SKIP")
        ] and total == sum(counts)


def test_second_load_outcomes(spark, data_dir, store):
    history = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "portal_downloads"), key=lambda row: row["fetch_id"]
    ):
        if row["redirect_to"] is None:
            history[row["url"]].append(row)
    expected = []
    for url, rows in history.items():
        first, last = (
            row if CsvFile.of(row).status == "OK" else None
            for row in (rows[0], rows[-1])
        )
        if first and last:
            outcome = "unchanged" if first["content"] == last["content"] else "replaced"
        else:
            outcome = "created" if last else "kept" if first else "absent"
        current = last or first
        expected.append(
            (
                url,
                outcome,
                current and current["fetch_id"],
                current and len(CsvFile.of(current).rows),
            )
        )
    assert collect_tuples(
        ingest.portal_ingest_rerun(spark, data_dir, store_dir=store.root)
    ) == sorted(expected)

    rows = collect_tuples(RawTables(store, ["url"]).rows(), "url", "row_no", "cells")
    rerun = ingest.portal_ingest_rerun(spark, data_dir, store_dir=store.root)
    assert collect_tuples(rerun) == sorted(expected)
    assert (
        collect_tuples(RawTables(store, ["url"]).rows(), "url", "row_no", "cells")
        == rows
    )


def test_table_names(spark, tmp_path):
    names = ["a100_月次.CSV", "B200_x.csv", "2024_list.csv", "駐輪場.csv", "一覧.csv"]
    table_names = ingest.resource_table_names(
        spark, write_portal(tmp_path, names, [], package="123_open-data")
    )
    assert [
        row[1:]
        for row in collect_tuples(
            table_names, "resource_pos", "name_rule", "table_name"
        )
    ] == [
        ("code", "A100_RIDERS"),
        ("code", "B200"),
        ("code", "2024"),
        ("name", "BIKE_PARKS"),
        ("package", "T_123_OPEN_DATA"),
    ]


@pytest.mark.parametrize("stop", ["raw_files", "raw_tables"])
def test_interrupted_load_preserves_existing_tables_and_can_be_retried(
    spark, tmp_path, store, crash_before, stop
):
    names = ["X_.csv", "Y_.csv"]
    initial_downloads = [(0, b"old,gone\n1,2\n3,4\n"), (1, b"a.b,`c`\n5,6\n")]
    tables = RawTables(store, ingest.TABLE_KEY)
    ingest.portal_ingest(
        spark,
        write_portal(tmp_path / "monday", names, initial_downloads),
        store_dir=store.root,
    )
    # The second download of Y is deliberately not valid in any encoding.
    updated_dir = write_portal(
        tmp_path / "tuesday",
        names,
        [*initial_downloads, (0, b"new\n7\n"), (1, b"\x81\x20")],
    )
    crash_before(stop)
    with pytest.raises(RuntimeError):
        ingest.portal_ingest(spark, updated_dir, store_dir=store.root)
    assert collect_tuples(tables.read("A", "X")) == [("1", "2"), ("3", "4")]

    ingest.portal_ingest(spark, updated_dir, store_dir=store.root)
    assert collect_dicts(tables.read("A", "X")) == [{"new": "7"}]
    tables.compact()
    assert collect_dicts(tables.read("A", "Y")) == [{"a.b": "5", "`c`": "6"}]
    assert store.read("raw_rows").count() == 4
    with pytest.raises(LookupError):
        tables.read("A", "Z")


def test_reports_run_on_newly_ingested_files(spark, sample_dir, tmp_path):
    tram_csv = "乗車人数【人】,備考,総数/定期/定期外,年度\n70,,総数,2020\n30,x,定期,2020\n5,,総数,2020\n".encode(
        "cp932"
    )
    input_dir = write_portal(
        tmp_path, ["S201_.csv", "S999_.csv"], [(0, tram_csv), (1, tram_csv)]
    )
    for table in ("semantic_model", "table_name_map"):
        write_table(tmp_path, table, read_rows(sample_dir, table))
    rows = ingest.portal_series_rows(spark, input_dir)
    assert (
        rows.dtypes == read_table(spark, sample_dir, "stat_rows").dtypes
        and rows.count() == 3
    )
    rows.write.partitionBy("series").parquet(f"{input_dir}/stat_rows.parquet")
    report = reports.tram_annual(spark, input_dir)
    assert (
        "series"
        in executed_plan(report).partition("PartitionFilters: [")[2].partition("]")[0]
    )
    assert collect_tuples(report) == [("A", "2020", 75, None)]


def test_unreadable_pages_are_quarantined(spark, odd_dir, store):
    ingest.manifest_resources(spark, odd_dir, store_dir=store.root)
    reasons = Counter(
        reason for (reason,) in collect_tuples(store.read("unreadable_pages"), "reason")
    )
    assert reasons == {"no body": 1, "not a JSON object": 7, "no package list": 1}


def test_fetch_with_custom_transport(spark, tmp_path, store):
    redirects = {
        f"{HOST}/0": f"{HOST}/file",
        f"{HOST}/1": "https://elsewhere.example/",
        f"{HOST}/2": f"{HOST}/2",
    }

    def fake_get(url, timeout):
        assert url.startswith(HOST), "a request left the allowed host"
        if url.endswith("/3"):
            raise TimeoutError
        return (
            Response(302, redirects[url])
            if url in redirects
            else Response(200 if "file" in url else 404, None, b"a\n1\n")
        )

    input_dir = write_portal(tmp_path, [f"T{index}_.csv" for index in range(5)], [])
    fetcher = HttpFetcher(ingest.PORTAL_HOSTS, connections=2, get=fake_get)
    fetched = ingest.resource_fetch(
        spark, input_dir, fetcher=fetcher, store_dir=store.root
    )
    assert [
        row[1:]
        for row in collect_tuples(
            fetched, "url", "outcome", "redirects", "content_bytes"
        )
    ] == [
        ("ok", 1, 4),
        ("blocked", 1, None),
        ("too_many_redirects", 30, None),
        ("unanswered", 0, None),
        ("http_error", 0, None),
    ]
    assert collect_tuples(store.read("fetched_files"), "final_url", "content") == [
        (f"{HOST}/file", b"a\n1\n")
    ]
    ingest.portal_ingest(spark, input_dir, store_dir=store.root)
    assert collect_tuples(RawTables(store, ingest.TABLE_KEY).read("A", "T0")) == [
        ("1",)
    ]


@pytest.mark.parametrize(
    ("status", "redirect_to"), [(200, None), (302, f"{HOST}/next"), (404, None)]
)
def test_http_get_returns_status_without_following_redirects(
    monkeypatch, status, redirect_to
):
    def fake_https_open(handler, request):
        headers = email.message_from_string("Location: /next")
        return addinfourl(
            io.BytesIO(request.full_url.encode()), headers, request.full_url, status
        )

    monkeypatch.setattr(HTTPSHandler, "https_open", fake_https_open)
    assert http_get(f"{HOST}/表 1.csv", 1) == (
        status,
        redirect_to,
        f"{HOST}/%E8%A1%A8%201.csv".encode(),
    )


def test_live_listing_paginates_through_all_results(spark):
    def fake_get(url, timeout):
        query = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        count = {"organization:big": 5, "organization:small": 2}.get(query["fq"])
        if count is None:
            return Response(503, None, b"busy")
        resource_ids = range(count)[int(query["start"]) :][: int(query["rows"])]
        packages = [
            {"resources": [{"id": str(resource_id)}]} for resource_id in resource_ids
        ]
        return Response(
            200,
            None,
            json.dumps({"result": {"count": count, "results": packages}}).encode(),
        )

    organisations = spark.createDataFrame(
        [("small",), ("big",), ("down",)], "org_code string"
    )
    pages = HttpFetcher(ingest.PORTAL_HOSTS, connections=2, get=fake_get).listing(
        organisations, f"{HOST}/api", page_size=2
    )
    assert collect_tuples(pages, "page_id", "org_code") == [
        (1, "big"),
        (2, "big"),
        (3, "big"),
        (4, "down"),
        (5, "small"),
    ]
    resources = collect_tuples(extract_resources(pages), "page_id", "resource_id")
    assert resources == [
        (1, "0"),
        (1, "1"),
        (2, "2"),
        (2, "3"),
        (3, "4"),
        (5, "0"),
        (5, "1"),
    ]


def test_full_run_resumes_after_last_completed_stage(
    spark, sample_dir, store, crash_before
):
    crash_before("comments")
    with pytest.raises(RuntimeError):
        full_run.portal_full_run(spark, sample_dir, store_dir=store.root)
    catalog_dirs = store.live_folders("dataset_catalog")
    summary = collect_dicts(
        full_run.portal_full_run(spark, sample_dir, store_dir=store.root)
    )
    assert store.live_folders("dataset_catalog") == catalog_dirs

    listed = (
        (resource, file)
        for resource, file in read_listed_files(sample_dir)
        if file and resource["table_name"]
    )
    loaded = {
        (resource["org_code"], resource["table_name"]): file
        for resource, file in listed
        if file.status == "OK"
    }
    assert len(summary) == len(loaded)
    for row in summary:
        file = loaded[row["org_code"], row["table_name"]]
        assert (row["row_count"], row["described_columns"]) == (
            len(file.rows),
            len(file.header),
        )
        assert row["preview_report_rows"] == min(10, len(file.rows))
        assert row["table_comment"].startswith(
            f"{len(file.header)}列、{len(file.rows)}行の表。"
        )
        assert bool(row["tram_report_rows"]) == bool(
            "乗車人数【人】" in file.header and file.rows
        )
    assert any(row["population_report_rows"] == 24 for row in summary)


def test_second_full_run_ingests_new_downloads_and_optionally_translates(
    spark, tmp_path, store
):
    def run_pipeline(day, contents, **options):
        input_dir = write_portal(tmp_path / day, ["X_.csv"], contents)
        translation = {
            "source_text": "Table X, with 2 column(s).",
            "target_text": "二列の表。",
        }
        write_table(tmp_path / day, "translation_memory", [translation])
        summary = full_run.portal_full_run(
            spark, input_dir, store_dir=store.root, **options
        )
        return collect_tuples(
            summary, "row_count", "table_comment", "translated_comments"
        )

    initial_download = (0, b"place\npark\n")
    assert run_pipeline("monday", [initial_download]) == [(1, "1列、1行の表。", 0)]
    assert run_pipeline(
        "tuesday",
        [initial_download, (0, b"a,b\n1,2\n3,4\n")],
        describer=template_describer,
    ) == [(2, "二列の表。", 1)]


def test_reading_loaded_tables_by_name_prunes_bucket_partitions(
    spark, sample_dir, store
):
    listed = (
        (resource, file)
        for resource, file in read_listed_files(sample_dir)
        if file and file.status == "OK"
    )
    loaded = {
        (resource["org_code"], resource["table_name"]): file
        for resource, file in listed
    }
    requested = {
        key: file for key, file in loaded.items() if key[1] in ingest.SAMPLE_TABLES
    }
    expected = sorted(
        (*key, row_no, file.header, cells)
        for key, file in requested.items()
        for row_no, cells in file.rows.items()
    )
    assert (
        collect_tuples(
            ingest.loaded_table_read(spark, sample_dir, store_dir=store.root)
        )
        == expected
    )

    org, table = expected[0][:2]
    table_df = ingest.read_loaded_tables(store, [table, "ABSENT"], org)
    assert collect_tuples(table_df) == [
        row for row in expected if row[:2] == (org, table)
    ]
    for df in (table_df, RawTables(store, ingest.TABLE_KEY).read(org, table)):
        assert (
            "bucket"
            in executed_plan(df).partition("PartitionFilters: [")[2].partition("]")[0]
        )


def test_compaction_runs_once_superseded_data_exceeds_live_data(spark, tmp_path, store):
    contents = [(0, b"a\n1\n2\n3\n"), (0, b"a\n4\n")]
    for day in (1, 2):
        ingest.portal_ingest(
            spark,
            write_portal(tmp_path / str(day), ["X_.csv"], contents[:day]),
            store_dir=store.root,
        )
    assert collect_tuples(store.read("raw_rows"), "cells") == [(["4"],), (["a"],)]


def test_dashboard_built_from_loaded_files_includes_art_museum(
    spark, sample_dir, tmp_path, store
):
    art_museum_csv = "入館者総数【人】,年度\n10,2020\n10,2020\n7,2014\n".encode("cp932")
    zoo_csv = "年度,開園日数【日】,入園者総数【人】\n2020,25,900\n2021,26\n".encode(
        "cp932"
    )
    # The tram file is deliberately not valid in any encoding.
    input_dir = write_portal(
        tmp_path,
        ["S403_.csv", "S402_.csv", "S201_.csv"],
        enumerate([art_museum_csv, zoo_csv, b"\x81\x20"]),
    )
    for table in ("semantic_model", "table_name_map"):
        write_table(tmp_path, table, read_rows(sample_dir, table))
    headlines = full_run.portal_dashboard_build(spark, input_dir, store_dir=store.root)
    expected = [
        ("A", "2020", "art_museum", 20.0),
        ("A", "2020", "zoo", 900.0),
        ("A", "2021", "zoo", None),
    ]
    assert collect_tuples(headlines) == expected
    assert collect_tuples(store.read("dash_culture")) == [
        ("A", "2020", None, 900, 20),
        ("A", "2021", None, None, None),
    ]
