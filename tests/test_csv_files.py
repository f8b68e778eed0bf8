import csv
import io
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from civicstats.plans import files, profiles
from civicstats.sources import csv_files
from civicstats.sources.raw_tables import RawTables
from civicstats.sources.stage import scan_files
from tests.brute_force import WHITESPACE, CsvFile, decode, latest, number, total, whole
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_dicts,
    collect_tuples,
    write_table,
)


def read_successful_downloads(data_dir):
    return [
        row
        for row in read_rows(data_dir, "portal_downloads")
        if row["http_status"] == 200
    ]


def current(data_dir):
    latest_downloads = latest(
        read_rows(data_dir, "portal_downloads"), "fetch_id", "url"
    )
    return [(row, CsvFile.of(row)) for row in latest_downloads.values()]


def assert_result(df, expected):
    assert expected
    assert_same_rows(
        collect_dicts(df), [dict(zip(df.columns, row, strict=True)) for row in expected]
    )


def test_decoding(spark, data_dir):
    expected = []
    for row in read_successful_downloads(data_dir):
        if row["content"] is not None:
            encoding, text = decode(row["content"])
            utf8_text = row["content"].decode("utf-8", "replace")
            ambiguous = (
                encoding == "cp932"
                and utf8_text.encode() == row["content"]
                and utf8_text != text
            )
            expected.append(
                (
                    row["fetch_id"],
                    encoding,
                    text,
                    None if text is None else len(text),
                    ambiguous,
                )
            )
    assert any(row[-1] for row in expected)
    assert_result(files.csv_decode(spark, data_dir), expected)


def test_ambiguous_file_uses_first_matching_encoding(spark, tmp_path):
    folder = write_table(
        tmp_path,
        "portal_downloads",
        [{"fetch_id": 1, "http_status": 200, "content": "年度".encode()}],
    )
    assert collect_tuples(
        files.csv_decode(spark, folder), "file_text", "ambiguous"
    ) == [("蟷ｴ蠎ｦ", True)]
    assert collect_tuples(
        files.csv_decode(spark, folder, encodings=("utf-8", "cp932")), "file_text"
    ) == [("年度",)]


def test_repaired_rows(spark, data_dir):
    expected = []
    for row in read_successful_downloads(data_dir):
        file = CsvFile.of(row)
        if file.header:
            expected += [
                (row["fetch_id"], row_no, cells)
                for row_no, cells in {0: file.header, **file.rows}.items()
            ]
    assert_result(files.csv_rows_repaired(spark, data_dir), expected)


def test_repair_audit(spark, data_dir):
    expected = []
    for row in read_successful_downloads(data_dir):
        file = CsvFile.of(row)
        width, sizes = len(file.header), [len(record) for record in file.kept.values()]
        short_count = sum(size < width for size in sizes)
        long_count = sum(size > width for size in sizes)
        counts = (
            width,
            len(sizes),
            len(file.data) - len(sizes),
            short_count,
            long_count,
        )
        expected.append(
            (
                row["fetch_id"],
                file.status,
                *(counts if file.status == "OK" else [0] * 5),
            )
        )
    assert_result(files.csv_repair_audit(spark, data_dir), expected)


def test_population_files(spark, data_dir, store):
    expected = []
    for row, file in current(data_dir):
        required_columns = ["年次", "月次", "性別", "人数【人】"]
        if (
            all(file.header.count(name) == 1 for name in required_columns)
            and "種別" not in file.header
        ):
            for row_no, cells in file.rows.items():
                *labels, population = (
                    cells[file.header.index(name)] for name in required_columns
                )
                expected.append(
                    (
                        row["fetch_id"],
                        row_no,
                        row["org_code"],
                        *labels,
                        whole(population),
                    )
                )
    assert_result(
        files.population_files_load(spark, data_dir, store_dir=store.root), expected
    )
    files.population_files_load(spark, data_dir, store_dir=store.root)
    assert_result(store.read("population"), expected)


def test_tram_report(spark, data_dir, store):
    latest_file_by_org = {}
    for row in sorted(
        read_successful_downloads(data_dir), key=lambda row: row["fetch_id"]
    ):
        file = CsvFile.of(row)
        if file.status == "OK" and {
            "年度",
            "総数/定期/定期外",
            "乗車人数【人】",
            "乗車料収入【円】",
        } <= set(file.header):
            latest_file_by_org[row["org_code"]] = file
    expected = []
    for org, file in latest_file_by_org.items():
        values_by_year = defaultdict(list)
        for record in (dict(zip(file.header, cells)) for cells in file.rows.values()):
            year = record["年度"]
            if (
                record["総数/定期/定期外"] == "総数"
                and len(year) == 4
                and year.isascii()
                and year.isdigit()
            ):
                values_by_year[year].append(
                    (whole(record["乗車人数【人】"]), whole(record["乗車料収入【円】"]))
                )
        expected += [
            (org, year, *map(total, zip(*values_by_year[year])))
            for year in sorted(values_by_year)[-10:]
        ]
    assert_result(
        files.tram_report_from_files(spark, data_dir, store_dir=store.root), expected
    )
    org, file = next(iter(latest_file_by_org.items()))
    assert RawTables(store, ["org_code"]).read(org).columns == file.header


def test_column_profile(spark, data_dir):
    expected = []
    for row, file in current(data_dir):
        for position, name in enumerate(file.header if file.data else []):
            cells = [cells[position] for cells in file.rows.values()]
            non_blank = [cell for cell in cells if cell.strip(WHITESPACE)]
            numeric_ratio = (
                sum(number(cell) is not None for cell in non_blank) / len(non_blank)
                if non_blank
                else None
            )
            counts = (len(cells), len(cells) - len(non_blank), len(set(non_blank)))
            min_max = (min(non_blank, default=None), max(non_blank, default=None))
            expected.append(
                (row["fetch_id"], position, name, *counts, *min_max, numeric_ratio)
            )
    assert_result(profiles.csv_column_profile(spark, data_dir), expected)


def test_every_table_and_column_is_described(spark, data_dir):
    descriptions = collect_dicts(profiles.describe_from_table_data(spark, data_dir))
    expected = {
        row["fetch_id"]: len(file.header) + 1
        for row, file in current(data_dir)
        if file.data
    }
    assert Counter(row["fetch_id"] for row in descriptions) == expected
    assert all(
        row["description"].endswith("。") and "null" not in row["description"]
        for row in descriptions
    )


def test_descriptions_reflect_table_data(spark, tmp_path):
    text = "年度,地区,人数【人】,地区ID,備考\n2019,北,1000,1,\n2021,北,2.5,1,\n2020,南,,2,\n"
    download = {
        "fetch_id": 1,
        "url": "u",
        "http_status": 200,
        "content": text.encode("cp932"),
    }
    descriptions_df = profiles.describe_from_table_data(
        spark, write_table(tmp_path, "portal_downloads", [download])
    )
    assert collect_tuples(
        descriptions_df, "ordinal_position", "role", "description"
    ) == [
        (
            0,
            "table",
            "5列、3行の表。対象は2019年から2021年まで。行は「地区」で分かれる。数値として「人数【人】」を収める。",
        ),
        (
            1,
            "period",
            "「年度」は時期を表す列。2019から2021までを含む。例は「2019」「2020」「2021」。",
        ),
        (2, "category", "「地区」は区分を表す列。2種類の値がある。例は「北」「南」。"),
        (
            3,
            "measure",
            "「人数【人】」は数値の列。最小は2.5、最大は1,000。単位は人。例は「1000」「2.5」。3行のうち1行は空欄。",
        ),
        (
            4,
            "identifier",
            "「地区ID」は識別に使う列。2種類の値がある。例は「1」「2」。",
        ),
        (5, "empty", "「備考」は値の入っていない列。3行のうち3行は空欄。"),
    ]


def test_examples_include_most_frequent_value_regardless_of_length(spark, tmp_path):
    content = "\n".join(["note", "a", "b", "c", "x" * 40, "x" * 40]).encode()
    download = {"fetch_id": 1, "url": "u", "http_status": 200, "content": content}
    descriptions_df = profiles.describe_from_table_data(
        spark, write_table(tmp_path, "portal_downloads", [download])
    )
    assert (
        f"例は「{'x' * 40}」「a」「b」。"
        in descriptions_df.filter("ordinal_position = 1").first().description
    )


@pytest.mark.parametrize("encoding", ["utf-16-le", "utf-16-be"])
def test_utf16_is_rejected_unless_requested(spark, encoding):
    files_df = spark.createDataFrame(
        [("\ufeffa,b\n1,2\n".encode(encoding),)], "content binary"
    )
    assert collect_tuples(csv_files.parse_files(files_df), "status") == [("ERROR",)]
    assert collect_tuples(csv_files.decode_files(files_df, ["cp932", "utf-16"])) == [
        ("utf-16", "a,b\n1,2\n", False)
    ]


@given(
    st.lists(st.lists(st.text(',"\r\n a\\#\0あ😀'), min_size=1)),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_records_round_trip(records, quoting):
    text = io.StringIO()
    csv.writer(text, quoting=quoting).writerows(records)
    assert list(csv_files.split_records(text.getvalue())) == records


def test_file_larger_than_batch_preserves_all_rows(spark, tmp_path):
    count = csv_files.BATCH_RECORDS + csv_files.BLOCK_RECORDS
    (tmp_path / "long.csv").write_text(
        "n\n" + "".join(f"{row_no}\n" for row_no in range(1, count + 1))
    )
    (tmp_path / "note.csv").write_text(f'note\n"{"x" * 200_000}"\n')
    blocks_df = csv_files.parse_files(
        scan_files(spark, str(tmp_path), "*.csv").select("path", "content")
    )
    rows = collect_tuples(csv_files.extract_repaired_rows(blocks_df), "row_no", "cells")
    assert rows == sorted(
        [(row_no, [str(row_no)]) for row_no in range(1, count + 1)]
        + [(1, ["x" * 200_000])]
    )
