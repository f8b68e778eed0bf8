import json
from fractions import Fraction

from pyspark.sql import functions as F

from civicstats.functions import json_text, numbers, periods, text
from tests.brute_force import WHITESPACE, number, whole
from tests.odd_tables import INVALID_NUMBERS, NUMBERS


def evaluate(spark, values, *expressions):
    """Evaluate the expressions over a string column ``x`` and return one tuple per value, in input order."""
    df = spark.range(1, numPartitions=1).select(F.explode(F.lit(values)).alias("x"))
    return [tuple(row) for row in df.select(*expressions).collect()]


def test_numeric_parsing_accepts_only_plain_decimals(spark):
    cells = [
        *NUMBERS,
        *INVALID_NUMBERS,
        None,
        "9" * 15 + ".5",
        "0.4" + "9" * 60,
        "-0.5",
    ]
    actual = evaluate(
        spark, cells, numbers.as_bigint(F.col("x")), numbers.as_double(F.col("x"))
    )
    assert actual == [
        (whole(cell), None if number(cell) is None else float(number(cell)))
        for cell in cells
    ]


def test_percentages_are_rounded_exactly(spark):
    pairs = [
        (40, 100),
        (1, 0),
        (0, -5),
        (1, 16),
        (-1, 16),
        (1, -16),
        (29, 2000),
        (5 * 10**14 - 1, 10**18),
        (10**18, 3),
    ]
    df = spark.createDataFrame(pairs, "part long, total long")
    for part, total, actual in df.withColumn(
        "found", numbers.percent(F.col("part"), F.col("total"))
    ).collect():
        tenths = total and int(abs(Fraction(1000 * part, total)) + Fraction(1, 2))
        assert actual == (
            None if total == 0 else (-tenths if part * total < 0 else tenths) / 10
        )


def test_whitespace_handling_matches_between_python_and_spark(spark):
    assert text.WHITE_SPACE == WHITESPACE
    values = [
        WHITESPACE,
        f"{WHITESPACE}a{WHITESPACE}b{WHITESPACE}",
        "\x1c",
        "\N{ZERO WIDTH SPACE}",
        "",
    ]
    actual = evaluate(spark, values, text.strip("x"), text.is_blank("x"))
    assert actual == [
        (value.strip(WHITESPACE), not value.strip(WHITESPACE)) for value in values
    ]


def test_bigrams_are_pairs_of_code_points(spark):
    actual = evaluate(
        spark,
        ["A b\n😀😀", "😀", None],
        text.bigrams(text.normalize_for_comparison("x")),
    )
    assert actual == [(["ab", "b😀", "😀😀"],), ([],), (None,)]


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    def is_object(value):
        try:
            return isinstance(json.loads(value, parse_constant=int), dict)
        except (TypeError, ValueError):
            return False

    values = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a":1,"a":2}',
        "{} x",
        "{}}",
        "{}]",
        "{},{}",
        "{}{}",
    ]
    values += ['{"a":', "[{}]"]
    values += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\n"}',
        '{"a":"\\q"}',
        '{"a":1,}',
        '{"a":01}',
        "null",
        "3",
        "",
        None,
    ]
    assert evaluate(spark, values, json_text.is_json_object("x")) == [
        (is_object(value),) for value in values
    ]


def test_fiscal_years(spark):
    actual = evaluate(
        spark,
        ["2021-03", "2021-04", "2021-12"],
        periods.fiscal_year("x"),
        periods.fiscal_year("x", 10),
    )
    assert actual == [(2020, 2020), (2021, 2020), (2021, 2021)]
