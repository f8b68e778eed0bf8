"""Tests for model-derived primary and foreign keys, including checks and joins across different dimension columns."""

import pytest

from civicstats.plans import quality, semantic
from civicstats.sources.keys import (
    STANDARD_KEYS,
    ModelKeys,
    ForeignKey,
    infer_model_keys,
    read_keys,
)
from civicstats.sources.model import read_model
from tests.support import collect_tuples, write_table

MONTH_KEY = ("stat_year", "stat_month")
# Births reference the population by month and sex. The two series store sex in different columns.
DIMENSIONS = {
    "people": {"member1": "sex"},
    "events": {"member1": "kind", "member2": "sex"},
}
ROWS = [
    ("people", "2020-01", "f", None, "100"),
    ("people", "2020-01", "f", None, "100"),
    ("people", "2020-02", "f", None, "300"),
    ("people", "2020-04", "f", None, "900"),
    ("people", None, "f", None, "7"),
    ("events", "2020-01", "birth", "f", "4"),
    ("events", "2020-02", "birth", "f", "6"),
    ("events", "2020-02", "death", "f", "3"),
    ("events", "2020-03", "birth", "f", "50"),
    ("events", "2020-03", "birth", "f", "51"),
    ("events", None, "birth", "f", "1"),
]


@pytest.fixture
def folder(spark, tmp_path):
    entries = []
    for series, members in DIMENSIONS.items():
        for slot, header in {
            "stat_year": "year",
            "stat_month": "month",
            **members,
            "value1": "count",
        }.items():
            kind = "fact" if slot == "value1" else "dimension"
            names = {"entry_name": f"{series}.{header}", "source_name": header}
            entries.append(
                {"entry_kind": kind, "series": series, "slot": slot, **names}
            )
    write_table(tmp_path, "semantic_model", entries)
    flags = [
        {"entry_name": "people.count", "is_level": True},
        {"entry_name": "events.kind", "keep_apart": True},
    ]
    write_table(tmp_path, "semantic_flags", flags)
    names = ("series", "stat_month", "member1", "member2", "value1")
    write_table(
        tmp_path, "stat_rows", [dict(zip(names, row), stat_year="2020") for row in ROWS]
    )
    return tmp_path


def test_declared_keys_override_standard_keys(spark, folder):
    assert read_keys(spark, str(folder)) == STANDARD_KEYS
    declared_keys = [
        {"series": "people", "slots": [*MONTH_KEY, "member1"]},
        {"series": "events", "slots": [*MONTH_KEY, "member1", "member2"]},
        {
            "series": "events",
            "slots": [*MONTH_KEY, "member2"],
            "parent_series": "people",
        },
    ]
    data_dir = write_table(folder, "semantic_keys", declared_keys * 2)
    assert read_keys(spark, data_dir) == infer_model_keys(read_model(spark, data_dir))
    assert collect_tuples(
        quality.model_key_check(spark, data_dir),
        "problem",
        "series",
        "stat_month",
        "row_count",
    ) == [
        ("duplicate", "events", "2020-03", 2),
        ("duplicate", "people", "2020-01", 2),
        ("orphan", "events", None, 1),
        ("orphan", "events", "2020-03", 2),
    ]


def test_ratios_use_overlapping_months_and_average_level_metrics(spark, folder):
    ratios = semantic.related_fact_ratios(spark, str(folder))
    assert collect_tuples(
        ratios, "member1", "member2", "amount", "parent_amount", "periods", "ratio"
    ) == [
        ("birth", "f", 10.0, 200.0, 2, 0.05),
        ("death", "f", 3.0, 300.0, 1, 0.01),
    ]


def test_standard_keys_can_be_inferred_from_sample_model(spark, sample_dir):
    inferred_keys = infer_model_keys(read_model(spark, sample_dir))
    assert STANDARD_KEYS.primary.items() <= inferred_keys.primary.items()
    assert inferred_keys.reference("museum", "zoo") == STANDARD_KEYS.reference(
        "museum", "zoo"
    )
    with pytest.raises(LookupError):
        inferred_keys.reference("zoo", "museum")


@pytest.mark.parametrize(
    "primary, references",
    [
        ({"a": ("value1",)}, []),
        ({"a": ()}, []),
        ({"a": MONTH_KEY}, [("a", MONTH_KEY, "b")]),
        ({"a": MONTH_KEY, "b": MONTH_KEY}, [("a", MONTH_KEY[:1], "b")]),
        ({"a": MONTH_KEY, "b": MONTH_KEY}, [("a", ("stat_year", "member1"), "b")]),
        (
            {"a": MONTH_KEY, "b": MONTH_KEY},
            [("a", MONTH_KEY, "b"), ("a", MONTH_KEY[::-1], "b")],
        ),
    ],
)
def test_invalid_join_keys_are_rejected(primary, references):
    with pytest.raises(ValueError):
        ModelKeys(primary, tuple(ForeignKey(*reference) for reference in references))
