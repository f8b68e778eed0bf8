"""Tests that byte-range loading returns the same rows as whole-file loading, regardless of range boundaries."""

import codecs
import re
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest

from civicstats.operators import prefix_scan
from civicstats.plans.files import csv_ranges_load, csv_rows_repaired
from civicstats.sources import csv_ranges
from tests.brute_force import decode
from tests.support import read_rows, collect_tuples, write_table

# Fragments for synthetic CSV files. In CP932, the trail bytes of ソ and 表 are backslashes,
# and those of ＝ and 亜 are also valid lead bytes.
CSV_FRAGMENTS = [*'"",,\n\n\ra ソ表＝亜①', "\r\n", '""', '","', '"\n"']


def reference_record_starts(content):
    """Return the start offset of each CSV record by scanning the content byte by byte."""
    body = content.removeprefix(codecs.BOM_UTF8)
    starts = []
    state = "record"
    for offset, byte in enumerate(body.decode("latin-1"), len(content) - len(body)):
        if state == "record":
            starts.append(offset if starts else 0)
        if state == "quoted":
            state = "cell" if byte == '"' else state
        elif byte == '"' and state != "plain":
            state = "quoted"
        else:
            state = {",": "cell", "\n": "record"}.get(byte, "plain")
    return starts


def check_ranges(spark, data_dir, range_bytes):
    rows = {
        row[:2]: row[2] for row in collect_tuples(csv_rows_repaired(spark, data_dir))
    }
    ranges = defaultdict(list)
    for download in read_rows(data_dir, "portal_downloads"):
        if download["http_status"] == 200 and decode(download["content"])[0]:
            for row_no, start in enumerate(
                reference_record_starts(download["content"])
            ):
                ranges[download["fetch_id"], start // range_bytes].append(
                    (start, row_no)
                )
    expected = [
        (
            file_id,
            range_no,
            *starts[0],
            len(starts),
            [
                {"row_no": n, "cells": rows[file_id, n]}
                for _, n in starts
                if (file_id, n) in rows
            ],
        )
        for (file_id, range_no), starts in sorted(ranges.items())
    ]
    assert sum(len(range_row[-1]) for range_row in expected) == len(rows) > 0
    assert (
        collect_tuples(csv_ranges_load(spark, data_dir, range_bytes=range_bytes))
        == expected
    )


def test_multilevel_prefix_scan_matches_sequential_scan(spark, monkeypatch):
    monkeypatch.setattr(prefix_scan, "RUN_STEPS", 3)
    rng, rows, expected = Random(0), [], []
    for sequence_id, length in enumerate([1, 3, 4, 27, 29]):
        transitions = [
            [(rng.randrange(3), rng.randrange(5)) for _ in range(3)]
            for _ in range(length)
        ]
        states = list(
            accumulate(
                transitions,
                lambda acc, step: (step[acc[0]][0], acc[1] + step[acc[0]][1]),
                initial=(2, 0),
            )
        )
        rows += [
            (sequence_id, position, step) for position, step in enumerate(transitions)
        ]
        expected += [
            (sequence_id, position, *states[position : position + 2])
            for position in range(length)
        ]
    steps_df = spark.createDataFrame(
        rows[::-1], f"id int, position long, moves {prefix_scan.STATES_SCHEMA}"
    )
    actual = prefix_scan.with_scan_states(steps_df, "id", "position", [2], 29).collect()
    assert (
        sorted(
            (row.id, row.position, *map(tuple, row.before + row.after))
            for row in actual
        )
        == expected
    )


def test_range_load_matches_whole_file_load(spark, data_dir):
    check_ranges(spark, data_dir, 4_096)


@pytest.mark.parametrize("size", [4, 7])
def test_handles_boundaries_inside_quotes_multibyte_characters_and_line_endings(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(prefix_scan, "RUN_STEPS", 8)
    rng = Random(size)
    texts = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(40))) for _ in range(600)
    ]
    contents = [
        text.encode(rng.choice(["cp932", "cp932", "utf-8", "utf-8-sig", "utf-16"]))
        for text in texts
    ]
    # Add deliberately truncated files, many of which end in the middle of a multibyte character.
    contents += [content[:-1] for content in contents[:150]] + [
        None,
        codecs.BOM_UTF8,
        "a\n😀😀,😀\n".encode(),
    ]
    rows = [
        {"fetch_id": n, "url": "u", "http_status": 200, "content": content}
        for n, content in enumerate(contents)
    ]
    check_ranges(spark, write_table(tmp_path, "portal_downloads", rows), size)


def test_landed_files_are_split_across_tasks_and_failures_are_isolated(
    spark, odd_dir, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 5_000)
    landing_dir = tmp_path / "landed files"
    landing_dir.mkdir()
    lines = [
        " 名前 ,a.b",
        "short",
        " , ",
        "x,y,z",
        *(f'"①,""\n～",{number}' for number in range(2_000)),
    ]
    for codec in ("cp932", "utf-8-sig", "utf-16"):
        (landing_dir / f"{codec} 100%.csv").write_bytes(
            "\r\n".join(lines).encode(codec)
        )
    (landing_dir / "runaway.CSV").write_text('a\n"' + "never closed\n" * 1_000)
    loaded_df = csv_ranges_load(
        spark, odd_dir, range_bytes=1_000, landed=str(landing_dir), store_dir=store.root
    )
    expected = [(0, ["名前", "a.b"]), (1, ["short", ""]), (3, ["x", "y"])]
    expected += [(number + 4, ['①,"\n～', str(number)]) for number in range(2_000)]
    assert (
        collect_tuples(loaded_df.selectExpr("inline(loaded_rows)"))
        == sorted(expected * 2)
        and len(loaded_df.inputFiles()) > 1
    )
    outcomes = collect_tuples(store.read("range_files"), "path", "encoding", "failure")
    assert [
        (re.search(r"([\w-]+)[^/]*$", path)[1], *rest) for path, *rest in outcomes
    ] == [
        ("cp932", "cp932", None),
        ("runaway", "cp932", "a record is too long"),
        ("utf-16", None, "the content is missing or in no known encoding"),
        ("utf-8-sig", "utf-8", None),
    ]


def test_missing_file_is_reported_as_failed(spark, tmp_path):
    missing_df = spark.createDataFrame(
        [(1, f"{tmp_path}/gone.csv", 9)], "file_id long, path string, length long"
    )
    result = csv_ranges.load_ranges(missing_df)
    assert collect_tuples(result.ranges) == [] and collect_tuples(
        result.files.filter("failure IS NOT NULL"), "file_id"
    ) == [(1,)]
