from collections import Counter

from civicstats.plans.drafting import semantic_model_draft
from tests.brute_force import WHITESPACE, CsvFile, latest, number
from tests.support import read_rows, collect_tuples, write_table

PERIODS = {"年次": "year", "年度": "year", "月次": "month", "年月": "month"}


def reference_draft(file):
    columns, records = [], list(file.rows.values())
    for position, name in enumerate(file.header):
        cells = [
            record[position] for record in records if record[position].strip(WHITESPACE)
        ]
        numeric_cells = [cell for cell in cells if number(cell) is not None]
        role = PERIODS.get(
            name, "fact" if 2 * len(numeric_cells) > len(cells) else "dimension"
        )
        is_float = 2 * sum("." in cell for cell in numeric_cells) > len(numeric_cells)
        data_type = "string" if role != "fact" else "float" if is_float else "int"
        total_label = next(
            (
                label
                for label in ("総数", "計")
                if label in cells and role == "dimension"
            ),
            None,
        )
        columns.append((position, name, role, data_type, total_label))
    key = [position for position, _, role, *_ in columns if role != "fact"]
    has_key = bool(key) and len(
        {tuple(record[position] for position in key) for record in records}
    ) == len(records)
    return [(*column, has_key) for column in columns]


def test_draft_covers_all_valid_latest_downloads(spark, data_dir):
    latest_downloads = latest(
        read_rows(data_dir, "portal_downloads"), "fetch_id", "url"
    ).values()
    files = {row["fetch_id"]: CsvFile.of(row) for row in latest_downloads}
    valid_files = [
        (fetch_id, file)
        for fetch_id, file in sorted(files.items())
        if file.status == "OK"
    ]
    expected = [
        (fetch_id, *row)
        for fetch_id, file in valid_files
        for row in reference_draft(file)
    ]
    assert collect_tuples(semantic_model_draft(spark, data_dir)) == expected


def test_roles_are_inferred_by_majority_and_draft_is_stored(spark, tmp_path, store):
    csv_text = "年度,種別,half,count,rate\n2020,計,1,1,0.5\n2020,総数,x,2.5, 1.5\n2021,計,,-,2\n"
    download = {
        "fetch_id": 1,
        "url": "u",
        "http_status": 200,
        "content": csv_text.encode("cp932"),
    }
    draft_df = semantic_model_draft(
        spark,
        write_table(tmp_path, "portal_downloads", [download]),
        store_dir=store.root,
    )
    assert [row[3:] for row in collect_tuples(draft_df)] == [
        ("year", "string", None, True),
        ("dimension", "string", "総数", True),
        ("dimension", "string", None, True),
        ("fact", "int", None, True),
        ("fact", "float", None, True),
    ]
    assert Counter(collect_tuples(store.read("draft_model"), "entry_kind")) == {
        ("table",): 1,
        ("dimension",): 3,
        ("fact",): 2,
    }
