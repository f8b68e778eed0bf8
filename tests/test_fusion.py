"""Check reciprocal rank fusion of semantic and lexical rankings."""

import pytest

from civicstats.operators.fusion import fuse_rankings
from civicstats.plans import search
from tests.support import collect_tuples


@pytest.fixture
def rankings(spark):
    def make_ranking(names):
        return spark.createDataFrame(
            [(1, *hit) for hit in enumerate(names, 1)],
            ["question_id", "hit_rank", "name"],
        )

    return {"left": make_ranking("bcd"), "right": make_ranking("aec")}


def test_hit_in_both_rankings_ranks_first_and_ties_break_by_name(rankings):
    assert collect_tuples(
        fuse_rankings(rankings, ["name"]),
        "hit_rank",
        "name",
        "left_rank",
        "right_rank",
        "score",
    ) == [
        (1, "c", 2, 3, 1 / 62 + 1 / 63),
        (2, "a", None, 1, 1 / 61),
        (3, "b", 1, None, 1 / 61),
        (4, "e", None, 2, 1 / 62),
        (5, "d", 3, None, 1 / 63),
    ]


def test_ranking_weights_are_applied_and_validated(rankings):
    fused = collect_tuples(
        fuse_rankings(rankings, ["name"], {"left": 2}), "hit_rank", "name"
    )
    assert "".join(name for _, name in fused) == "cbdae"
    for weights in ({"left": 0}, {"other": 1}):
        with pytest.raises(ValueError):
            fuse_rankings(rankings, ["name"], weights)
