"""Generate small input tables that cover edge cases. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path
from random import Random

from tests.support import write_table

HOST = "https://data.portal.example"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
ORGS = ["A", "A", "B", "市"]
BLANKS = [None, "", " ", IDEOGRAPHIC_SPACE + "\n", "\xa0"]
NUMBERS = [
    "0",
    "1",
    "7",
    "7",
    "40",
    "100",
    " 12 ",
    "-3",
    "2.5",
    "-2.5",
    "0.00005",
    "3.0",
    "007",
    "3000000000",
]
INVALID_NUMBERS = [
    "",
    " ",
    IDEOGRAPHIC_SPACE,
    "-",
    "x",
    "NaN",
    "1,234",
    "１２",
    "1e3",
    "+4",
    "5.",
    ".5",
    "6\n",
    "\t6",
    "1" * 16,
]
SEXES = ["総数", "総数", "男", "女"]
MEMBERS = {
    "population": (SEXES, [None]),
    "vitals": (["出生", "死亡"], SEXES),
    "migration": (["転入", "転出", "婚姻"], SEXES),
    "tram": (["総数", "定期", "定期外"], [None]),
    "tram_ops": ([None], [None]),
    "airport": (["乗客", "降客"], [None]),
    "waste": (["収集および搬入量"] * 4 + ["収集", "処理量"], list("甲乙丙丁戊己～😀")),
    "water": (["住宅", "店舗"], [None]),
    "museum": (["総数", "常設", "企画"], ["大人", "小中学生"]),
    "zoo": ([None], [None]),
    "art_museum": ([None], [None]),
    "fire": (["計", "建物", "林野", "車両", "船舶", "その他", "all"], [None]),
    "accidents": (["東署", "西署"], ["件数", "死者", "傷者", "死者数"]),
    "spending": (list("abcdefghij～😀"), ["x", "y"]),
    "jobs": (["有効求人倍率", "就職率", "充足率", "有効求人倍率(季調)"], [None]),
    "Odd series/1": (["x"], [None]),
}
TRAM = "年度,月次,総数/定期/定期外,乗車人数【人】,乗車料収入【円】"
CSV_FILES = [
    None,
    b"",
    b"\n",
    b"\n\n",
    b"\x81\x20",
    BYTE_ORDER_MARK,
    "a,b\n1,2\n".encode("utf-16"),
    "年度,n\n2020,1".encode(),
    b"a,b",
    b"a,b\r\n,\r\n",
    b"a,a\n1,2\n",
    b"a,A, \n1,2,3\n",
    b"a,A,b.c,`d`\n1,2,3,4\n",
    b'a,b,c\n1,2\n1,2,3,4\n\n ,\t,\n,,,x\n"x,""y""\r\nz",\\N,#\nNULL,p\rq,"r\rs"\n1,2\n',
    f"{IDEOGRAPHIC_SPACE}名前 ,印\n①～㈱, x \n{IDEOGRAPHIC_SPACE},\n".encode("cp932"),
    BYTE_ORDER_MARK + '"名前",印\n😀,～\n～,😀\n'.encode(),
    ("n\n" + "\n".join(str(number % 7 or "") for number in range(4_001))).encode(),
    "人数【人】, 性別 ,月次,年次,x,x\n 12 ,総数,2020-01,2020\n2.5,男\n\n1e3,女,2020-01,2020,,,z\n".encode(
        "cp932"
    ),
    "年次,月次,性別,人数【人】\n2020,2020-02,総数,5\n2020,2020-03,総数,6\n".encode(
        "cp932"
    ),
    "年次,月次,性別,人数【人】\n".encode("cp932"),
    "年次,月次,性別,性別,人数【人】\n2020,2020-01,男,女,1\n".encode("cp932"),
    "年次,月次,種別,性別,人数【人】\n2020,2020-01,出生,女,1\n".encode("cp932"),
    (
        TRAM
        + "".join(
            f"\n{year},,総数,{year}.5,x\n{year},,定期,1,1" for year in range(2008, 2022)
        )
    ).encode("cp932"),
    BYTE_ORDER_MARK
    + f"{TRAM}\n2020,,総数,1\n2020,,総数,1\n2020 ,,総数,9,9\n2019,,総数,,3".encode(),
    f"{TRAM},\n2020,,総数,5,5\n".encode("cp932"),
]
WORDS = [
    "人口",
    "路面電車の利用者",
    "利用者",
    "Zoo",
    "zoo",
    "火事",
    "計画",
    "保育所",
    "😀",
    "ＺＯＯ",
    " ",
    IDEOGRAPHIC_SPACE,
    "a",
    "2020年",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables and return the data directory."""
    random = Random(seed)
    catalog_tables, catalog_columns, replies = _generate_catalog_tables(random)
    pages, downloads = _generate_portal_tables(random)
    tables = {
        "stat_rows": _generate_stat_rows(random),
        "semantic_model": _build_semantic_model(),
        "semantic_flags": [
            {"entry_name": "population.people", "is_level": True},
            {"entry_name": "vitals.kind", "keep_apart": True},
            {"entry_name": "vitals.sex", "keep_apart": False},
            {"entry_name": "tram.riders"},
            {"entry_name": "unknown", "is_level": True},
        ],
        "portal_pages": pages,
        "portal_downloads": downloads,
        "table_name_map": [
            {"name_key": "A100", "table_name": "A100_RIDERS"},
            {"name_key": "駐輪場", "table_name": "PARKS"},
        ],
        "catalog_tables": catalog_tables,
        "catalog_columns": catalog_columns,
        "description_replies": replies,
        "translation_memory": [
            {"source_text": source, "target_text": target}
            for source, target in [
                ("one", "一"),
                ("two", ""),
                ('it\'s "3"\n', " "),
                ("four", None),
                (" ", "空"),
            ]
        ],
        "staged_documents": _generate_uploads(random),
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate([None, *_generate_texts(random)])
        ],
        "chunk_changes": _generate_chunk_changes(random),
        "user_questions": _generate_questions(random),
    }
    for name, rows in tables.items():
        random.shuffle(rows)
        write_table(data_dir, name, rows[::2], 0)
        write_table(data_dir, name, rows[1::2], 1)
    return str(data_dir)


def _generate_stat_rows(random: Random) -> list[dict]:
    def generate_member(members: list) -> str | None:
        return random.choice(
            members if random.random() < 0.88 else [None, "", " 総数", "総数"]
        )

    def generate_value() -> str:
        return random.choice(NUMBERS if random.random() < 0.75 else INVALID_NUMBERS)

    rows = []
    for _ in range(7_000):
        series = random.choice(list(MEMBERS))
        year = random.choice([2014, 2015, 2020, 2021, 2023])
        month = random.choice([1, 3, 4, 5, 11, 12])
        edge_case_years = [str(year - 1), "", f"{year}年", f"{year}\n", "２０２０"]
        edge_case_months = [None, "", f"{year}-13", f"{year}-4", f"{year}-04\n"]
        rows.append(
            {
                "org_code": (
                    random.choice(ORGS)
                    if random.random() < 0.97
                    else f"sparse{random.randrange(4)}"
                ),
                "series": series,
                "stat_year": (
                    str(year)
                    if random.random() < 0.85
                    else random.choice(edge_case_years)
                ),
                "stat_month": (
                    f"{year}-{month:02d}"
                    if random.random() < 0.9
                    else random.choice(edge_case_months)
                ),
                "member1": generate_member(MEMBERS[series][0]),
                "member2": generate_member(MEMBERS[series][1]),
                "value1": generate_value(),
                "value2": generate_value() if random.random() < 0.9 else None,
                "value3": generate_value() if random.random() < 0.5 else None,
                "loaded_at": random.choice(
                    [datetime(2019, 12, 31), datetime(2020, 1, 1), datetime(2022, 5, 5)]
                ),
            }
        )
    for month in (1, 2):
        base_row = {
            "org_code": "flat",
            "stat_year": "2020",
            "stat_month": f"2020-0{month}",
            "member1": "総数",
        }
        rows += [
            {**base_row, "series": "population", "value1": "5"},
            {**base_row, "series": "tram", "value1": str(month)},
        ]
    return rows + random.sample(rows, 300)


def _build_semantic_model() -> list[dict]:
    def make_entry(
        name: str,
        kind: str,
        series: str | None = None,
        slot: str | None = None,
        **fields,
    ) -> dict:
        return {
            "entry_name": name,
            "entry_kind": kind,
            "series": series,
            "slot": slot,
            **fields,
        }

    return [
        make_entry(
            "population",
            "table",
            "population",
            source_name="PEOPLE",
            description="住民の 'table' \\ ${x}。",
        ),
        make_entry(
            "population again",
            "table",
            "population",
            source_name="PEOPLE",
            description="second",
        ),
        make_entry("tram", "table", "tram", source_name="TRAM", description=""),
        make_entry("zoo", "table", "zoo", source_name="TRAM"),
        make_entry("odd", "table", "Odd series/1", description="odd"),
        make_entry("absent", "table", "absent", source_name="ABSENT"),
        make_entry("homeless", "table", source_name="HOMELESS"),
        make_entry(
            "population.year",
            "dimension",
            "population",
            "stat_year",
            source_name="id",
            members=["2020"],
        ),
        make_entry(
            "population.sex",
            "dimension",
            "population",
            "member1",
            source_name="性別",
            total_member="総数",
            members=["総数", "男", "男", None, "不詳"],
            synonyms=["", None, "男女"],
            description='It\'s "sex".',
        ),
        make_entry(
            "population.people",
            "fact",
            "population",
            "value1",
            data_type="int",
            synonyms=["人口"],
            source_name="Name",
        ),
        make_entry(
            "population.twin",
            "fact",
            "population",
            "value1",
            default_agg="avg",
            description="loses to people",
        ),
        make_entry(
            "tram.ticket",
            "dimension",
            "tram",
            "member1",
            members=[],
            total_member="総数",
        ),
        make_entry("tram.unused", "dimension", "tram", "member2", members=["x"]),
        make_entry(
            "tram.riders",
            "fact",
            "tram",
            "value1",
            data_type="int",
            synonyms=["利用者", "路面電車の利用者"],
        ),
        make_entry(
            "tram.lost", "fact", "tram", "value9", data_type="int", source_name="ID"
        ),
        make_entry("tram.nowhere", "fact", "tram"),
        make_entry("vitals.year", "dimension", "vitals", "stat_year", source_name="id"),
        make_entry(
            "vitals.kind", "dimension", "vitals", "member1", members=["出生", "死亡"]
        ),
        make_entry(
            "vitals.sex",
            "dimension",
            "vitals",
            "member2",
            total_member="総数",
            source_name="性別",
        ),
        make_entry("vitals.people", "fact", "vitals", "value1", data_type="int"),
        make_entry(
            "zoo.mean",
            "fact",
            "zoo",
            "value3",
            data_type="float",
            default_agg="avg",
            synonyms=["zoo", "Zoo", "利用者"],
        ),
        make_entry("zoo.year", "fact", "zoo", "stat_year", data_type="int"),
        make_entry(
            "odd.amount", "fact", "Odd series/1", "value2", description="amount"
        ),
        make_entry("stray", "fact", None, "value1", synonyms=["😀"]),
        make_entry(
            "riders", "metric", "tram", "value1", source_name="id", synonyms=["a a"]
        ),
        make_entry("second", "verified_query", description="人口 計画"),
        make_entry("first", "verified_query", description="人口計画"),
        make_entry("animals", "verified_query", description="ZOO 😀 利用者"),
        make_entry("fire_annual", "verified_query", description="火事"),
        make_entry("tram_recent", "verified_query", description="路面電車の利用者"),
        make_entry("short", "verified_query", description="a"),
        make_entry("silent", "verified_query"),
    ]


def _generate_portal_tables(random: Random) -> tuple[list[dict], list[dict]]:
    downloads = []
    urls = [
        None,
        "",
        IDEOGRAPHIC_SPACE,
        f"{HOST}/never",
        "https://data.portal.example.evil/x",
    ]

    def add_download(
        url: str,
        status: int | None = 200,
        content: bytes | None = None,
        redirect_to: str | None = None,
    ) -> None:
        row = {
            "url": url,
            "http_status": status,
            "content": content,
            "redirect_to": redirect_to,
        }
        downloads.append(
            {"fetch_id": len(downloads), "org_code": random.choice(ORGS), **row}
        )
        urls.append(url)

    for i, content in enumerate(CSV_FILES):
        add_download(f"{HOST}/file{i}", 200, content)
    for i in range(30):
        for _ in range(random.randint(1, 3)):
            content = random.choice(
                [random.choice(CSV_FILES), b"a\n1\n", b"b,c\n1\n2\n"]
            )
            add_download(
                f"{HOST}/again{i}", random.choice([200, 200, 200, 404, None]), content
            )
    for hop in range(1, 33):
        add_download(f"{HOST}/hop{hop}", 302, b"", f"{HOST}/hop{hop - 1}")
    add_download(f"{HOST}/hop0", 200, b"a\n1\n2\n3\n")
    add_download(f"{HOST}/self", 301, None, f"{HOST}/self")
    for hop in range(7):
        add_download(f"{HOST}/loop{hop}", 307, None, f"{HOST}/loop{(hop + 1) % 7}")
    add_download(f"{HOST}/away", 302, None, "https://elsewhere.example/back")
    add_download("https://elsewhere.example/back", 302, None, f"{HOST}/hop0")
    add_download(f"{HOST}/silent", None, None, f"{HOST}/hop0")
    add_download(f"{HOST}/nowhere", 302, None, f"{HOST}/never")
    add_download(f"{HOST}/moved", 200, b"old\n1\n")
    add_download(f"{HOST}/moved", 301, None, f"{HOST}/hop0")

    resource_names = [
        None,
        "",
        "a100_月次.CSV",
        " A100_x.csv",
        "B200_x.csv",
        "2024_list.csv",
    ]
    resource_names += ["駐輪場 .csv", "駐輪場.csv ", "A100", "_x.csv"]
    package_names = [None, "", "一覧", "123_open-data", "x" * 29 + "-y", "a😀b"]
    resources = [
        {
            "id": str(resource_id),
            "name": random.choice(resource_names),
            "format": random.choice(["CSV", "csv"]),
            "url": url,
        }
        for resource_id, url in enumerate(
            [*dict.fromkeys(urls), f" {HOST}/hop0\n", f"{HOST}/hop0"]
        )
    ]
    resources += [
        {"format": file_format, "url": f"{HOST}/hop0"}
        for file_format in ("XLSX", " CSV", "CSV\n", None, "Csv")
    ]
    resources += [None, {}]
    random.shuffle(resources)
    bodies = [
        None,
        "",
        "[]",
        "null",
        "<html></html>",
        '{"success": false}',
        '{"result": {"results": []}}',
    ]
    for start in range(0, len(resources), 12):
        packages = [
            {
                "name": random.choice(package_names),
                "title": '題\t"名"',
                "resources": resources[offset : offset + 4],
                "extra": [1],
            }
            for offset in range(start, start + 12, 4)
        ]
        bodies.append(
            json.dumps({"result": {"results": [{"name": "bare"}, None, *packages]}})
        )
    bodies += [
        bodies[-1],
        bodies[-2][:-1],
        bodies[-2] + " and more",
        bodies[-2].replace('"', "'"),
    ]
    pages = [
        {"page_id": page_id, "org_code": random.choice(ORGS), "body": body}
        for page_id, body in enumerate(bodies)
    ]
    return pages, downloads


def _generate_catalog_tables(
    random: Random,
) -> tuple[list[dict], list[dict], list[dict]]:
    column_names = ["id", "ID", "Name", "性別", " id", "é", "O'Neil"]
    descriptions = [None, "", " ", "one", "one", "two", 'it\'s "3"\n', "four", "five"]
    tables = [
        {
            "table_id": table_id,
            "org_code": random.choice([*ORGS, f"small{table_id}"]),
            "table_schema": random.choice(
                ["PUBLIC"] * 5 + ["public", "INFORMATION_SCHEMA"]
            ),
            "table_name": random.choice(
                [
                    "PEOPLE",
                    "TRAM",
                    "tram",
                    "ABSENT",
                    "HOMELESS",
                    "DATASET_CATALOG",
                    "%s",
                ]
            ),
            "table_type": random.choice(
                ["BASE TABLE"] * 4 + ["VIEW", "TEMPORARY TABLE"]
            ),
            "table_comment": random.choice([*BLANKS, *["kept"] * 5]),
        }
        for table_id in range(90)
    ]
    columns = [
        {
            "table_id": table_id,
            "ordinal_position": position * 2 + 1,
            "column_name": random.choice(column_names),
            "column_comment": random.choice(
                [random.choice(BLANKS), f" note {position}"]
            ),
        }
        for table_id in range(95)
        for position in range(random.randrange(6))
    ]

    def generate_reply() -> str | None:
        def generate_entries(count: int) -> list:
            candidate_names = [*column_names, "É", "name", "ghost", None]
            entries = [
                {
                    "name": random.choice(candidate_names),
                    "description": random.choice(descriptions),
                }
                for _ in range(count)
            ]
            return entries + random.choice([[], [], [None], [{}]])

        valid_reply = json.dumps(
            {
                "TABLE": generate_entries(random.randrange(3)),
                "COLUMNS": generate_entries(random.randrange(9)),
            }
        )
        malformed_replies = [
            None,
            "Sorry.",
            valid_reply[:-1],
            valid_reply + " Done!",
            f"[{valid_reply}]",
            "{}",
            "null",
            '{"COLUMNS": "none"}',
        ]
        return (
            valid_reply if random.random() < 0.75 else random.choice(malformed_replies)
        )

    replies = [
        {
            "reply_id": reply_id,
            "table_id": random.randrange(98),
            "reply": generate_reply(),
        }
        for reply_id in range(220)
    ]
    return tables, columns, replies


def _generate_texts(random: Random) -> list[str]:
    fragments = [
        "# 見出し\n",
        "\n\n## Part\n",
        "文です。",
        "A sentence. ",
        "word ",
        "\r\n",
    ]
    fragments += ["😀", "e\N{COMBINING ACUTE ACCENT}", IDEOGRAPHIC_SPACE]
    mixed_texts = [
        "".join(
            random.choices(fragments, [random.random() ** 3 for _ in fragments], k=700)
        )
        for _ in range(8)
    ]
    boundary_length_texts = [
        "x" * size for size in (1, 30, 31, 450, 500, 501, 950, 951, 1_000)
    ]
    padded_texts = ["a" * 440 + " " * 600 + "b" * 40, " " * 300 + "y" * 500 + "\n" * 9]
    return [
        *mixed_texts,
        *boundary_length_texts,
        "",
        " \n" * 400,
        "😀" * 981,
        *padded_texts,
    ]


def _generate_uploads(random: Random) -> list[dict]:
    contents = [text.encode() for text in _generate_texts(random)]
    contents += [BYTE_ORDER_MARK * 2 + b"z" * 40, BYTE_ORDER_MARK]
    contents += [b"ok \xff" * 20, b"\xed\xa0\x80" * 20, b"%PDF-1.4 broken"]
    files = [
        (f"folder {i}/文書.v2.{random.choice(['md', 'TXT'])}", content)
        for i, content in enumerate(contents)
    ]
    paths = [
        "a.md",
        "A.md",
        "a.txt",
        "a.pdf",
        "_b.PDF",
        ".md",
        "md",
        "../c.md",
        "d.md\n",
        "e.docx",
        "f:*?[.txt",
    ]
    files += [(random.choice(paths), random.choice(contents)) for _ in range(60)]
    return [
        {
            "upload_id": upload_id,
            "org_code": random.choice(ORGS),
            "file_path": path,
            "content": content,
        }
        for upload_id, (path, content) in enumerate(files)
    ]


def _generate_embedding(random: Random) -> list | None:
    valid_vector = [random.gauss(0, 1) for _ in range(64)]
    fixed_vectors = [
        [1.0] * 64,
        [2.0] * 64,
        [-1.0] * 64,
        [1e-30] + [0.0] * 63,
        [3e38] * 63 + [0.0],
    ]
    invalid_vectors = [
        None,
        [],
        valid_vector[:63],
        [*valid_vector, 1.0],
        [0.0] * 64,
        [None] * 64,
    ]
    invalid_vectors += [
        [*valid_vector[:63], invalid_value]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    return random.choice(
        [
            valid_vector,
            valid_vector,
            valid_vector,
            random.choice(fixed_vectors),
            random.choice(invalid_vectors),
        ]
    )


def _generate_phrase(random: Random) -> str:
    return "".join(random.choices(WORDS, k=random.randrange(7)))


def _generate_chunk_changes(random: Random) -> list[dict]:
    changes = [
        {
            "change_id": change_id,
            "org_code": random.choice(ORGS),
            "chunk_id": random.choice(["c", "C", "～", "😀"])
            + str(random.randrange(15)),
            "file_name": random.choice(["f", "F", ""]),
            "chunk_index": random.randrange(4),
            "chunk_text": random.choice(
                [
                    None,
                    "同じ文",
                    "長" * 200,
                    *(_generate_phrase(random) for _ in range(4)),
                ]
            ),
            "embedding": _generate_embedding(random),
            "changed_at": random.choice([datetime(2024, 8, 31), datetime(2024, 9, 1)]),
        }
        for change_id in range(400)
    ]
    return changes + random.sample(changes, 60)


def _generate_questions(random: Random) -> list[dict]:
    questions = [
        {
            "question_id": question_id,
            "org_code": random.choice([*ORGS, "no chunks"]),
            "asked_at": random.choice([datetime(2024, 9, 30), datetime(2024, 10, 1)]),
            "question": _generate_phrase(random) if random.random() < 0.9 else None,
            "embedding": _generate_embedding(random),
            "max_results": random.choice([None, None, -1, 0, 1, 3, 2**31 - 1]),
            "file_filter": random.choice([None, None, "f", "", "unknown"]),
            "max_chunk_index": random.choice([None, None, -1, 0, 2]),
            "tool_label": random.choice(
                [None, "statistics", "documents", "email", "Email"]
            ),
        }
        for question_id in range(150)
    ]
    question_with_members = {
        **questions[0],
        "question_id": 150,
        "org_code": ORGS[0],
        "question": "定期外と男女の総数",
    }
    return [*questions, *random.sample(questions, 20), question_with_members]
