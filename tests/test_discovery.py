"""Check candidate and foreign key discovery against a brute-force search of all column sets and pairs."""

from itertools import combinations, product
from random import Random

import pytest

from civicstats.operators import unique_columns
from civicstats.plans import discovery
from tests.brute_force import WHITESPACE, CsvFile, latest
from tests.support import read_rows, collect_tuples, write_table


def read_current_tables(data_dir):
    for download in latest(
        read_rows(data_dir, "portal_downloads"), "fetch_id", "url"
    ).values():
        if (file := CsvFile.of(download)).status == "OK":
            yield download["fetch_id"], download["org_code"], file.header, set(
                map(tuple, file.rows.values())
            )


def expected_candidate_keys(data_dir):
    for fetch_id, _, header, records in read_current_tables(data_dir):
        keys = []
        for key in (
            subset
            for size in range(len(header))
            for subset in combinations(range(len(header)), size + 1)
        ):
            values = {tuple(record[position] for position in key) for record in records}
            if len(values) == len(records) > 1 and not any(
                set(other) < set(key) for other in keys
            ):
                keys.append(key)
                has_blanks = any(
                    not cell.strip(WHITESPACE)
                    for key_value in values
                    for cell in key_value
                )
                yield fetch_id, ",".join(map(str, key)), [
                    header[position] for position in key
                ], len(records), has_blanks


def expected_foreign_keys(data_dir):
    columns = [
        (
            fetch_id,
            position,
            name,
            org,
            [
                record[position]
                for record in records
                if record[position].strip(WHITESPACE)
            ],
        )
        for fetch_id, org, header, records in read_current_tables(data_dir)
        for position, name in enumerate(header)
    ]
    unique_keys = sorted(
        (len(cells), *rest, set(cells))
        for *rest, cells in columns
        if len(set(cells)) == len(cells)
    )
    for *column, org, cells in columns:
        parents = [
            key
            for key in unique_keys
            if key[4] == org and key[1] != column[0] and key[5].issuperset(cells)
        ]
        if parents and len(set(cells)) > 1:
            yield *column, len(set(cells)), len(parents), *parents[0][1:4]


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write random low-cardinality tables, plus one whose only candidate key spans all six of its columns."""
    rng = Random(0)
    tables = [list(product("01", repeat=6))]
    for _ in range(80):
        domains = [
            rng.sample(["", " ", *"abcdefgh"], rng.randint(1, 7))
            for _ in range(rng.randint(1, 7))
        ]
        tables.append(
            [
                tuple(map(rng.choice, domains))
                for _ in range(rng.choice([1, 2, 3, 4, 6, 40]))
            ]
        )
    csv_texts = (
        "\n".join(map(",".join, ["ABCDEFG"[: len(table[0])], *table, table[0]]))
        for table in tables
    )
    rows = [
        {
            "fetch_id": n,
            "org_code": "AAB"[n % 3],
            "url": str(n),
            "http_status": 200,
            "content": text.encode(),
        }
        for n, text in enumerate(csv_texts)
    ]
    return write_table(tmp_path_factory.mktemp("tangled"), "portal_downloads", rows)


@pytest.mark.parametrize(
    ("folder", "block_records"),
    [("sample_dir", 2_000), ("odd_dir", 2_000), ("tangled_dir", 5)],
)
def test_candidate_keys_match_brute_force(
    spark, request, store, monkeypatch, folder, block_records
):
    monkeypatch.setattr(unique_columns, "BLOCK_RECORDS", block_records)
    folder = request.getfixturevalue(folder)
    actual = collect_tuples(
        discovery.table_key_discovery(spark, folder, store_dir=store.root)
    )
    assert (
        actual
        == sorted(expected_candidate_keys(folder))
        == collect_tuples(store.read("candidate_keys"))
        != []
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "tangled_dir"])
def test_foreign_keys_match_brute_force(spark, request, store, configure, folder):
    if folder == "tangled_dir":
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = request.getfixturevalue(folder)
    actual = collect_tuples(
        discovery.table_reference_discovery(spark, folder, store_dir=store.root)
    )
    assert (
        actual
        == sorted(expected_foreign_keys(folder))
        == collect_tuples(store.read("candidate_references"))
    )


def test_key_discovery_avoids_exhaustive_search_on_wide_table(spark, tmp_path):
    records = [
        [f"c{n}" for n in range(300)],
        *([str(a), str(b), *["same"] * 298] for a in range(9) for b in range(9)),
    ]
    row = {
        "fetch_id": 1,
        "url": "u",
        "http_status": 200,
        "content": "\n".join(map(",".join, records)).encode(),
    }
    keys_df = discovery.table_key_discovery(
        spark, write_table(tmp_path, "portal_downloads", [row])
    )
    assert collect_tuples(keys_df) == [(1, "0,1", ["c0", "c1"], 81, False)]


def test_new_series_relationships_are_inferred_from_model_entries(spark, tmp_path):
    entries = [
        ("parks", "member1", "区"),
        ("parks", "stat_year", "年"),
        ("wards", "member2", "区"),
    ]
    model = [
        {
            "entry_name": series + slot,
            "entry_kind": "dimension",
            "series": series,
            "slot": slot,
            "source_name": name,
        }
        for series, slot, name in entries
    ]
    parks = [
        ("2020", "東"),
        ("2020", "東"),
        ("2021", "東"),
        ("2021", "西"),
        ("2021", None),
    ]
    rows = [
        {"series": "parks", "stat_year": year, "member1": ward} for year, ward in parks
    ]
    rows += [{"series": "wards", "member2": ward} for ward in ("東", "北", None)] + [
        {"org_code": "B", "series": "parks"}
    ]
    write_table(tmp_path, "semantic_model", model)
    relationships_df = discovery.model_relationships(
        spark, write_table(tmp_path, "stat_rows", rows)
    )
    assert collect_tuples(relationships_df) == [
        ("A", "parks", "wards", ["区"], 4, 3, 2, 1, 2, "many_to_one")
    ]
