"""Labelled training data for the secret tagger. All generated credentials are synthetic random strings."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_uppercase, digits, punctuation
from typing import NamedTuple

# Config keys that hold credentials, followed by keys that do not.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "access_token",
    "auth_token",
    "api_key",
    "apikey",
    "private_key",
    "access_key",
    "credentials",
    "db_password",
    "db_pass",
    "pw",
    "passwort",
    "contraseña",
    "mot de passe",
)
NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "port",
    "url",
    "path",
    "version",
    "id",
    "title",
    "email",
    "phone",
    "date",
    "type",
    "class",
    "timeout",
    "region",
    "key_name",
    "token_count",
    "password_hint",
    "max_tokens",
    "message",
    "label",
)
# Assignment syntaxes, as (prefix, suffix) pairs around the value.
ASSIGNMENT_TEMPLATES = (
    ('{} = "', '"'),
    ("{} = '", "'"),
    ("{}=", ""),
    ("{} = ", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("export {}=", ""),
    ("--{} ", ""),
    ("<{0}>", "</{0}>"),
    ('{} := "', '"'),
    ("'{}' => '", "',"),
    ("the {} is ", ""),
)
# Other contexts in which credentials appear. Each ~ is replaced with a random word.
SECRET_CONTEXTS = (
    ("Authorization: Bearer ", ""),
    ("Authorization: Basic ", ""),
    ("curl -u ~:", " https://~.example.com"),
    ("~://~:", "@~.example.com/~"),
    ("~://~:", "@~/~"),
    ("~://~:", "@~:5432"),
    ("~=~;Password=", ";~=~"),
    ("https://api.example.com/v1/items?key=", "&page=2"),
    ("パスワードは", "です。"),
    ("初期パスワードは「", "」です"),
    ("パスワード：", ""),
    ("トークンは", "を使ってください。"),
    ("認証キーは", "になります"),
)
# Similar contexts that surround non-secret values.
NON_SECRET_CONTEXTS = (
    ("型番は", "です。"),
    ("資料は「", "」です"),
    ("受付番号：", ""),
    ("様式は", "を使ってください。"),
    ("~://", "@~/~"),
    ("パスワードは", "文字以上にしてください。"),
    ("mailto:", "@~.example.org"),
)
# Service-specific API key prefixes.
KEY_PREFIXES = ("", "", "", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "hf_", "npm_")
# Special characters used in passwords, and leetspeak substitutions.
PASSWORD_SIGNS, LOOK_ALIKE_SIGNS = "!#$%*^&@-", {
    "a": "@",
    "e": "3",
    "i": "1",
    "o": "0",
    "s": "$",
}
# Values that appear in place of a real credential.
PLACEHOLDERS = (
    "",
    "null",
    "None",
    "true",
    "${DB_PASSWORD}",
    "<your key>",
    "********",
    "[SECRET]",
    'getenv("KEY")',
)
SAMPLE_PROSE = (
    "The password is stored in a vault, and every access token is renewed when the session ends. "
    "A secret is never written to the log. See the key figures of the internationalization report, page 12."
)
WORD_ENDINGS = ("", "", ",", ".", "!", "!", "?", ";", ":", "'s", "!!", "...", "*", "%")
# Source code snippets. Each ~ is replaced with an identifier or a value.
CODE_TEMPLATES = (
    "~(~, ~)",
    "if ~[~] != '~':",
    '"~", "~",',
    "~.~('%s: %d\\n' % ~)",
    'return "~"',
    "~ = -~*~",
    "# ~",
    "~=~,",
    "r'\\s+(\\w+)~'",
    '"%04d-%02d"',
    "{~: ~}",
    "~ == '~'",
    "<~>~</~>",
    "~/~#~",
    "~ = ~+1",
    "~ = 2.0+~-~",
)
SAMPLE_PATHS = (
    "",
    "",
    "",
    "notes.md",
    "page.txt",
    "settings.yaml",
    "app.json",
    ".env",
    "main.py",
    "client.js",
)

_ALPHANUMERIC = ascii_letters + digits


class TrainingExample(NamedTuple):
    """A file and its secret spans, as code point offsets with exclusive ends."""

    path: str
    text: str
    spans: list[tuple[int, int]]


def build_context_text() -> str:
    """Return the fixed context vocabulary of the generated examples as a single string."""
    affixes = (
        part
        for template in (*ASSIGNMENT_TEMPLATES, *SECRET_CONTEXTS, *NON_SECRET_CONTEXTS)
        for part in template
    )
    return " ".join(
        [*SECRET_NAMES, *NON_SECRET_NAMES, *KEY_PREFIXES, *PLACEHOLDERS, *affixes]
    )


def generate_examples(
    base_examples: Sequence[TrainingExample], count: int, seed: int = 0
) -> list[TrainingExample]:
    """Inject credentials and hard negatives into the base examples, sample prose and ``count`` new config files."""
    random, examples = Random(seed), []
    for example in [
        *base_examples,
        *[TrainingExample("", SAMPLE_PROSE, [])] * (count // 10),
        *[TrainingExample("", "", [])] * count,
    ]:
        is_prose = bool(example.text)
        for _ in range(
            random.randint(0, math.isqrt(len(example.text) // 16))
            if is_prose
            else random.randint(3, 20)
        ):
            parts = (
                _random_secret(random)
                if random.random() < 0.25
                else _random_hard_negative(random)
            )
            example = _insert_value(example, parts, is_prose, random)
        examples.append(example._replace(path=random.choice(SAMPLE_PATHS)))
    random.shuffle(examples)
    return examples


def _insert_value(
    example: TrainingExample, parts: tuple[str, str, str], inline: bool, random: Random
) -> TrainingExample:
    """Insert a value and its context at a space outside existing secret spans, or append them as a new line."""
    (prefix, value, suffix), text = parts, example.text
    offset = text.find(" ", random.randint(0, len(text))) if inline else -1
    if offset < 0 or any(start - 30 <= offset <= end for start, end in example.spans):
        offset, prefix = len(text), "\n" + prefix
    else:
        prefix = " " + prefix
    snippet = prefix + value + suffix
    value_start = offset + len(prefix)
    spans = [
        (start + len(snippet), end + len(snippet)) if start >= offset else (start, end)
        for start, end in example.spans
    ]
    if value:
        spans.append((value_start, value_start + len(value)))
    return TrainingExample(example.path, text[:offset] + snippet + text[offset:], spans)


def _random_secret(random: Random) -> tuple[str, str, str]:
    """Generate a random ``(prefix, credential, suffix)`` tuple."""
    draw = random.random()
    if draw < 0.25:
        return "", _random_key(random), random.choice(["", "", ".", ","])
    prefix, suffix = (
        _random_context(SECRET_CONTEXTS, random)
        if draw < 0.5
        else _random_assignment(SECRET_NAMES, random)
    )
    generators = [
        _random_key,
        _random_password,
        _random_password,
        _random_password,
        _random_hex,
        *[_random_phrase] * suffix.startswith(("'", '"')),
    ]
    return prefix, random.choice(generators)(random), suffix


def _random_hard_negative(random: Random) -> tuple[str, str, str]:
    draw = random.random()
    if draw < 0.15:
        return (
            random.choice(PLACEHOLDERS).join(_random_assignment(SECRET_NAMES, random)),
            "",
            "",
        )
    if draw < 0.4:
        first, *rest = random.choice(CODE_TEMPLATES).split("~")
        return (
            first
            + "".join(
                random.choice([_random_identifier, _random_non_secret_value])(random)
                + part
                for part in rest
            ),
            "",
            "",
        )
    if draw < 0.48:
        return (
            random.choice([_random_identifier, _random_non_secret_value])(random).join(
                _random_context(NON_SECRET_CONTEXTS, random)
            ),
            "",
            "",
        )
    names = NON_SECRET_NAMES if random.random() < 0.7 else [_random_identifier(random)]
    return (
        _random_non_secret_value(random).join(
            _random_assignment(names, random) if draw < 0.78 else ("", "")
        ),
        "",
        "",
    )


def _random_context(templates: Sequence[tuple[str, str]], random: Random) -> list[str]:
    return [
        re.sub("~", lambda _: _random_word(random)[: random.randint(2, 9)], part)
        for part in random.choice(templates)
    ]


def _random_assignment(names: Sequence[str], random: Random) -> tuple[str, str]:
    name = random.choice([str, str, str.upper, str.title])(random.choice(names))
    prefix, suffix = random.choice(ASSIGNMENT_TEMPLATES)
    return prefix.format(name), suffix.format(name)


def _random_string(
    alphabet: str, min_length: int, max_length: int, random: Random
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))


def _random_hex(random: Random) -> str:
    return _random_string(digits + random.choice(["abcdef", "ABCDEF"]), 16, 64, random)


def _random_key(random: Random) -> str:
    """Generate a credential that is recognizable by its format alone."""
    url_safe = _ALPHANUMERIC + "-_"
    return random.choice(
        [
            random.choice(KEY_PREFIXES) + _random_string(_ALPHANUMERIC, 24, 48, random),
            random.choice(KEY_PREFIXES) + _random_string(url_safe, 24, 48, random),
            _random_string(_ALPHANUMERIC + "+/", 32, 64, random)
            + random.choice(["", "=", "=="]),
            "eyJ"
            + ".".join(_random_string(url_safe, 20, 50, random) for _ in range(3)),
            "AKIA" + _random_string(ascii_uppercase + digits, 16, 16, random),
        ]
    )


def _random_password(random: Random) -> str:
    template = random.choice(
        ["{0}{1}", "{0}_{1}", "{0}{1}!", "{0}{1}{2}", "{0}{3}{1}", "{0}{3}{2}{1}"]
    )
    number = random.randint(1, 10 ** random.randint(1, 4))
    symbol = random.choice(PASSWORD_SIGNS)
    memorable = template.format(
        _random_word(random), number, _random_word(random), symbol
    )
    leetspeak = "".join(
        random.choice([char, LOOK_ALIKE_SIGNS.get(char, char)]) for char in memorable
    )
    generated = random.choice(_ALPHANUMERIC) + _random_string(
        _ALPHANUMERIC + PASSWORD_SIGNS, 7, 19, random
    )
    return random.choice(
        [memorable, memorable.title(), leetspeak, generated, generated]
    )


def _random_phrase(random: Random) -> str:
    return " ".join(
        _random_word(random)[: random.randint(3, 9)]
        for _ in range(random.randint(3, 6))
    )


def _random_word(random: Random) -> str:
    return "".join(
        random.choice("bcdfghklmnprstw") + random.choice("aeiou")
        for _ in range(random.randint(2, 5))
    )


def _random_identifier(random: Random) -> str:
    """Generate an identifier in a common naming style, such as ``utf32_be`` or ``ImportError``."""
    apply_case, separator = random.choice(
        [(str, "_"), (str, ""), (str.upper, "_"), (str.title, "")]
    )
    parts = (
        _random_word(random)[: random.randint(1, 8)]
        + random.choice(["", "", "", "2", "32", "256"])
        for _ in range(4)
    )
    return separator.join(list(map(apply_case, parts))[: random.randint(1, 4)])


def _random_non_secret_value(random: Random) -> str:
    words = [_random_word(random) for _ in range(random.randint(2, 5))]
    numbers = [str(random.randint(0, 255)) for _ in range(4)]
    return random.choice(
        [
            words[0],
            " ".join(words),
            " ".join(
                random.choice([word, word.title()]) + random.choice(WORD_ENDINGS)
                for word in words
            ),
            "".join(words).upper(),
            _random_identifier(random),
            random.choice(["", words[0], words[0][0]])
            + random.choice(punctuation) * random.choice([2, 3, 3, 12, 70]),
            f"{random.uniform(-1, 1) * 10 ** random.randint(-9, 9):.{random.randint(2, 17)}g}",
            random.choice("_-./").join(words),
            words[0]
            + "".join(map(str.title, words[1:]))
            + random.choice(["", "", "2", "64"]),
            f"https://www.example.com/{'/'.join(words)}/{numbers[0]}.html",
            f"{words[0]}.{numbers[0]}@mail{numbers[1]}.example.org",
            f"{words[0]}_v{numbers[0]}_{random.randint(1990, 2030)}.csv",
            f"+1 ({random.randint(200, 999)}) 555-{random.randint(100, 199):04d}",
            f"{random.randint(1990, 2030)}-0{random.randint(1, 9)}-{random.randint(10, 28)}T10:30:00Z",
            ".".join(numbers[: random.randint(2, 4)]),
            _random_string(digits, 1, 19, random),
            str(uuid.UUID(int=random.getrandbits(128), version=4)),
        ]
    )
