"""All numbers, dates and addresses in these tests are synthetic."""

import re
from datetime import date, datetime, timedelta
from hashlib import sha256
from ipaddress import ip_address
from random import Random

import pytest
from xxhash import xxh64_intdigest

from civicstats.llm import jobs
from civicstats.llm.pseudonyms import pseudonymize
from tests.llm.samples import documents, make_edge_case_rows, with_clashing_columns
from tests.support import executed_plan, read_rows, collect_dicts, collect_tuples

KEY = "a key for the tests"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "667-45-6789": "ssn",
    "+1 (017) 555-0113": "phone",
    "017-555-0113": "phone",
    "+81 96 555 0100": "phone",
    "192.0.2.55": "ip",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "Ann.b+7@mail.example.com": "email",
}
INVALID_IDENTIFIERS = "2021-02-29 1799-12-31 256.1.1.1 1.02.3.4 1.2.3.4.5 666-45-6789 x4111111111111111 12345 a@b".split()


def pseudonymize_texts(spark, texts, key=KEY, **options):
    return collect_dicts(
        pseudonymize(documents(spark, enumerate(texts)), key, **options).orderBy(
            "doc_id"
        )
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def passes_luhn(text):
    digits = [int(digit) for digit in re.findall(r"\d", text)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def reference_permutation(numbers, domains, kind):
    """Apply the Feistel network with the demo key, keeping each number within its original range."""
    ranges = [
        next(domain for domain in domains if number in domain) for number in numbers
    ]
    state = list(map(range.index, ranges, numbers))
    key_digest = sha256(jobs.DEMO_SECRET_KEY.encode()).hexdigest()
    for round_index in range(10):
        round_hash = sha256(
            f"{key_digest}:{kind}:{round_index}:{list(map(len, ranges))}:{state[1 - round_index % 2 :: 2]}".encode()
        )
        for pos in range(round_index % 2, len(state), 2):
            shift = xxh64_intdigest(
                pos.to_bytes(4, "little"),
                xxh64_intdigest(round_hash.hexdigest().encode(), 42),
            )
            state[pos] = (state[pos] + shift - (shift >> 63 << 64)) % len(ranges[pos])
    return [domain[symbol] for domain, symbol in zip(ranges, state)]


def plain_pseudonym(found):
    """Return the expected pseudonym for a regex match in one of the sample documents' four PII formats."""
    value = found[0]
    digits = [int(digit) for digit in re.findall("[0-9]", found[0])]
    if "@" in value:
        code_points = [ord(char) for char in value[:-1] if char.isalnum()]
        replacement = map(
            chr,
            reference_permutation(
                code_points, [range(48, 58), range(65, 91), range(97, 123)], "email"
            ),
        )
        return re.sub("[0-9A-Za-z]", lambda _: next(replacement), value)
    if "." in value:
        octets = reference_permutation(
            list(map(int, value.split("."))),
            [range(10), range(10, 100), range(100, 256)],
            "ip",
        )
        return ".".join(map(str, octets))
    if "(" in value:
        return "({}{}{}) {}{}{}-{}{}{}{}".format(
            *reference_permutation(digits, [range(10)], "phone")
        )
    permuted_digits = reference_permutation(
        digits[1:-1], [range(10)], "card" if passes_luhn(value) else "account"
    )
    payloads = value[:-1], value[0] + "".join(map(str, permuted_digits))
    original, replacement = (
        next(digit for digit in range(10) if passes_luhn(f"{payload}{digit}"))
        for payload in payloads
    )
    return f"{payloads[1]}{(replacement + digits[-1] - original) % 10}"


def test_pseudonyms_are_consistent_across_contexts_and_formats(spark):
    values = [
        "+1 202 555 0113",
        "4111 1111 1111 1111",
        "+81 90 1234 5678",
        "1980-12-25",
        "1980-02-09",
        "096-555-0100",
    ]
    templates = [
        "{0} {1}",
        "tel {0} 20500 Washington",
        "{0} 24 hours a day",
        "in 2020 {1}",
        "{2} 12 {1} {1} 2026 123",
    ]
    templates += [
        "1999 2000 2001 2002 {1} {3}",
        "(12) {1}",
        "+44 {1} {5}",
        "{1} {0} {2} 7",
    ]
    variants = [
        "25/12/1980",
        "1980/2/9",
        "1980年02月09日",
        "昭和55年2月9日生",
        "０９６－５５５－０１００",
        "０９６-５５５-０１００",
    ]
    texts = [*values, *(template.format(*values) for template in templates), *variants]
    pseudonymized = [row["text"] for row in pseudonymize_texts(spark, texts)]
    pseudonyms = pseudonymized[: len(values)]
    assert not set(pseudonyms) & set(values) and pseudonymized[
        len(values) : -len(variants)
    ] == [template.format(*pseudonyms) for template in templates]

    dec_pseudonym, feb_pseudonym = map(date.fromisoformat, pseudonyms[3:5])
    fullwidth_phone = pseudonyms[5].translate(
        {code_point: code_point + 0xFEE0 for code_point in range(0x21, 0x7F)}
    )
    day_first, unpadded, padded, era_date, *phones = pseudonymized[-len(variants) :]
    assert (
        day_first == f"{dec_pseudonym:%d/%m/%Y}"
        and unpadded
        == f"{feb_pseudonym.year}/{feb_pseudonym.month}/{feb_pseudonym.day}"
    )
    assert padded == f"{feb_pseudonym:%Y年%m月%d日}" and phones == [
        fullwidth_phone,
        fullwidth_phone.replace("－", "-"),
    ]
    era_offset = {"明治": 1867, "大正": 1911, "昭和": 1925, "平成": 1988, "令和": 2018}[
        era_date[:2]
    ]
    assert (
        era_date[2:]
        == f"{feb_pseudonym.year - era_offset}年{feb_pseudonym.month}月{feb_pseudonym.day}日生"
    )
    assert [
        row["text"]
        for row in pseudonymize_texts(
            spark, pseudonymized[-len(variants) :], restore=True
        )
    ] == variants


def test_preserves_format_and_referential_integrity_and_skips_invalid_values(spark):
    values = [*VALID_IDENTIFIERS, "2020年2月29日", *INVALID_IDENTIFIERS]
    rows = pseudonymize_texts(
        spark, [*(f"é {value}." for value in values), ", ".join(values)]
    )
    pseudonyms = {value: row["text"][2:-1] for value, row in zip(values, rows)}
    assert rows[-1]["text"] == ", ".join(pseudonyms.values())
    assert [replacement["kind"] for replacement in rows[-1]["replacements"]] == [
        *VALID_IDENTIFIERS.values(),
        "date",
    ]
    assert all(
        pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        for value in VALID_IDENTIFIERS
    )
    assert all(pseudonyms[value] == value for value in INVALID_IDENTIFIERS)

    numbers = {
        value: kind
        for value, kind in VALID_IDENTIFIERS.items()
        if kind in ("card", "account")
    }
    assert all(
        passes_luhn(pseudonyms[value]) == (kind == "card")
        for value, kind in numbers.items()
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (017) 555-0113"]) == "1" + pseudonyms[
        "017-555-0113"
    ].replace("-", "")
    assert ip_address(pseudonyms["192.0.2.55"]) and pseudonyms[
        "Ann.b+7@mail.example.com"
    ].endswith("@mail.example.com")
    date_formats = {
        "2020-02-29": "%Y-%m-%d",
        "29.02.2020": "%d.%m.%Y",
        "02/29/2020": "%m/%d/%Y",
        "2020年2月29日": "%Y年%m月%d日",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_mapping_is_a_key_dependent_permutation(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    pseudonyms = pseudonymize_texts(spark, [" ".join(addresses)])[0]["text"].split()
    other_key_pseudonyms = pseudonymize_texts(
        spark, [" ".join(addresses[:500])], "another key"
    )[0]["text"].split()
    assert sorted(pseudonyms) == addresses
    assert (
        sum(map(str.__eq__, pseudonyms, addresses)) < 10
        and sum(map(str.__eq__, pseudonyms, other_key_pseudonyms)) < 10
    )


def test_restore_recovers_original_texts(spark):
    rng = Random(0)
    templates = [
        "#" * 16,
        "#" * 13,
        "###-##-####",
        "+## ### ### ####",
        "+###########",
        "1##.##.#.2##",
    ]
    templates += ["19##/0#/2#", "a##@b.org"]
    texts = [
        re.sub("#", lambda _: rng.choice("0123456789"), " and ".join(templates))
        for _ in range(150)
    ]
    texts += [
        str(date(1800, 1, 1) + timedelta(days)) + "T10:00"
        for days in (0, 1, 36_524, 146_096)
    ]
    pseudonymized = [row["text"] for row in pseudonymize_texts(spark, texts)]
    assert (
        not set(pseudonymized) & set(texts)
        and [
            row["text"]
            for row in pseudonymize_texts(spark, pseudonymized, restore=True)
        ]
        == texts
    )


def test_handles_edge_case_rows_and_replaces_only_selected_kinds(spark):
    rows = make_edge_case_rows("2020-02-29 192.0.2.55")
    result_df = pseudonymize(
        with_clashing_columns(documents(spark, rows)), KEY, kinds=["ip"]
    )
    ((pseudonym,),) = {
        tuple(replacement["value"] for replacement in row["replacements"])
        for row in collect_dicts(result_df)
        if row["replacements"]
    }
    expected = [
        (doc_id, text and text.replace("192.0.2.55", pseudonym))
        for doc_id, text in rows
    ]
    assert collect_tuples(result_df, "doc_id", "text") == collect_tuples(
        documents(spark, expected)
    )
    assert collect_tuples(pseudonymize(documents(spark, []), KEY, kinds=["ip"])) == []


def test_replaces_only_pii_in_sample_documents(spark, sample_dir):
    with pytest.warns(UserWarning, match="anyone can undo"):
        result_df = jobs.pseudonymized_documents(spark, sample_dir)
    assert "Python" not in executed_plan(result_df)
    pii_pattern = re.compile(
        r"\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[\w.]+@mail"
    )
    originals = {
        row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")
    }
    for row in collect_dicts(result_df):
        values = pii_pattern.findall(originals[row["doc_id"]].lower())
        assert row["n_replaced"] == len(values) and not any(
            value in row["text"] for value in values
        )
        substitution_pattern = r"(?ai)\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-z][\w.]*@(?=mail)"
        assert row["text"] == re.sub(
            substitution_pattern, plain_pseudonym, originals[row["doc_id"]]
        )
