"""Synthetic labelled texts to bootstrap the personal-data and secret models until reviewed findings exist.

Each text contains one value generated from a template, embedded in a matching context cue and padded
with random words. The value is either a positive example or a hard negative. No value is real.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    length,
    lit,
    ltrim,
    pmod,
    repeat,
    replace,
    rtrim,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_EMPTY_MARKER = "\N{EMPTY SET}"

# Placeholders for shapes and cues. Each is replaced with a random character from its alphabet.
D, N, L, U, H, A, B, P, W, V = map(chr, range(0xE000, 0xE00A))
_ALPHABETS = {
    D: _DIGITS,
    N: _DIGITS[2:],
    L: _LOWER + "aeiou" * 2 + _EMPTY_MARKER * 8,
    U: _UPPER,
    H: _DIGITS + "abcdef",
    A: _DIGITS + _LOWER + _UPPER,
    B: _DIGITS + _LOWER + _UPPER + "+/",
    P: _DIGITS + _LOWER + _UPPER + "!#$%&*?" * 2,
    W: _LOWER + "aeiounrst" * 2 + "éñüAET.,\n" + " " * 11,
    V: _DIGITS + "ABCDEF",
}


class _TemplateFamily(NamedTuple):
    """Templates for one `kind` of value, or for hard negatives if it is None. `{}` in a cue marks the value."""

    kind: str | None
    shapes: list[str]
    cues: list[str]


_NO_CUES = ["{}"] * 3
_EMAIL_CUES = [*_NO_CUES, "email: {}", "contact {}", "write to {}", "correo {}"]
_PHONE_CUES = ["phone: {}", "call {}", "Tel. {}", "mobile {}", "fax {}", "téléphone {}"]
_REFERENCE_CUES = [
    "order {}",
    "invoice no. {}",
    "tracking {}",
    "serial {}",
    "ref: {}",
    "ticket #{}",
    "SKU {}",
    "id {}",
]
_NAME, _HOST = f"j{L * 6}", f"m{L * 7}"
_LOCAL_PHONE_TEMPLATES = [
    f"({N}{D * 2}) {D * 3}-{D * 4}",
    f"{N}{D * 2}-{D * 3}-{D * 4}",
    f"{N}{D * 2}.{D * 3}.{D * 4}",
]
_PLAIN_NUMBER_TEMPLATES = [N + D * count for count in (6, 7, 8, 9, 10)]
_CARD_TEMPLATES = [
    D * 16,
    D * 16,
    *(sep.join([D * 4] * 4) for sep in " -."),
    f"3{D * 3} {D * 6} {D * 5}",
]
_IPV6_TEMPLATES = [f"2001:{H * 3}::{H * 4}", ":".join([H * 4] * 8)]

_PERSONAL_DATA_FAMILIES = [
    _TemplateFamily(
        "email",
        [
            f"{_NAME}@{_HOST}.com",
            f"{_NAME}.{D * 2}@{_HOST}{D}.co.uk",
            f"é{_NAME}ñ@{_HOST}.es",
        ],
        _EMAIL_CUES,
    ),
    _TemplateFamily(
        "email",
        [
            f"{_NAME} [at] {_HOST} [dot] com",
            f"{_NAME}(at){_HOST}.org",
            f"{_NAME} @ {_HOST}.net",
        ],
        _EMAIL_CUES,
    ),
    _TemplateFamily(
        "email",
        [f"{_NAME} at {_HOST} dot com", f"{_NAME}.{_NAME} AT {_HOST} DOT org"],
        _EMAIL_CUES,
    ),
    _TemplateFamily(
        None,
        [f"{_NAME} at {_HOST}.com", f"{_NAME} at www.{_HOST}.org", f"{_NAME} @{_HOST}"],
        ["{}", "{}/docs"],
    ),
    _TemplateFamily(
        None,
        [f"{_HOST}@{D}.{D}.{D}", f"{_NAME} @ {D}.{D * 2}", f"{_HOST}@latest"],
        ["{}", "install {}"],
    ),
    _TemplateFamily("phone", _LOCAL_PHONE_TEMPLATES, [*_NO_CUES, *_PHONE_CUES]),
    _TemplateFamily(
        "phone",
        [f"0{N} {D * 2} {D * 2} {D * 2} {D * 2}", f"0{D * 2} {D * 4} {D * 4}"],
        [*_NO_CUES, *_PHONE_CUES],
    ),
    _TemplateFamily(
        "phone",
        [f"+{N}{D} {D * 3} {D * 4}", f"+1 ({D * 3}) {D * 3}-{D * 4}"],
        [*_NO_CUES, *_PHONE_CUES],
    ),
    _TemplateFamily(
        "phone",
        [*_PLAIN_NUMBER_TEMPLATES, f"{D * 3}-{D * 4}", f"0{D * 3}/{D * 6}"],
        _PHONE_CUES,
    ),
    _TemplateFamily(
        None, _PLAIN_NUMBER_TEMPLATES, [*_NO_CUES, *_REFERENCE_CUES, "${}", "{} bytes"]
    ),
    _TemplateFamily(
        None,
        [*_LOCAL_PHONE_TEMPLATES, f"{D * 3}-{D * 2}-{D * 4}", f"{D * 3}-{D * 4}"],
        _REFERENCE_CUES,
    ),
    _TemplateFamily(
        None,
        [f"20{D * 2}-0{N}-1{D}", f"1{D}.0{N}.19{D * 2}", f"0{N}/2{D}/20{D * 2}"],
        ["{}", "on {}"],
    ),
    _TemplateFamily(
        None,
        [
            f"19{D * 2}-20{D * 2}",
            f"{N} {D * 3} {D * 3}",
            f"{N}{D}.{D * 6}",
            f"{N}{D * 5}.{D * 2}",
        ],
        ["{}"],
    ),
    _TemplateFamily(
        None,
        [f"978-{D}-{D * 2}-{D * 6}-{D}", f"978{D * 10}", f"1{D * 12}"],
        ["{}", "ISBN {}", "timestamp {}"],
    ),
    _TemplateFamily(
        "card", _CARD_TEMPLATES, [*_NO_CUES, "card {}", "Visa: {}", "paid with {}"]
    ),
    _TemplateFamily(None, [*_CARD_TEMPLATES, D * 14, D * 18], _REFERENCE_CUES),
    _TemplateFamily(
        None, [" ".join([f"20{D * 2}"] * 4), " ".join([f"19{D * 2}"] * 3)], _NO_CUES
    ),
    _TemplateFamily(
        "ip",
        [f"1{D * 2}.{N}{D}.{D}.1{D * 2}", f"{N}{D}.1{D * 2}.1{D * 2}.{N}{D}"],
        [*_NO_CUES, "host {}"],
    ),
    _TemplateFamily(
        "ip", [f"1{D * 2}[.]{D * 2}[.]{D}[.]{D * 2}", *_IPV6_TEMPLATES], ["{}", "IP {}"]
    ),
    _TemplateFamily(
        None,
        [f"1{D}:2{D}:3{D}", f"{D}:1{D}:0{D}", f"{D}.{D}.9{D * 2}.{D * 2}"],
        ["{}", "at {}", "build {}"],
    ),
    _TemplateFamily("ssn", [f"{D * 3}-{D * 2}-{D * 4}"], ["{}", "SSN {}"]),
    _TemplateFamily(
        "ssn",
        [D * 9, f"{D * 3} {D * 2} {D * 4}"],
        ["SSN: {}", "social security number {}"],
    ),
    _TemplateFamily(
        "iban",
        [f"DE{D * 20}", f"GB{D * 2} {U * 4}{f' {D * 4}' * 3} {D * 2}", f"ES{D * 22}"],
        ["{}", "IBAN {}"],
    ),
    _TemplateFamily(
        None,
        [f"{U * 2}{D * 10}", f"{U * 2}{D * 2}{U * 8}", f"{U * 2}{D * 2}{V * 20}"],
        ["{}", *_REFERENCE_CUES],
    ),
]

_KEY_CUES = [
    "api_key = '{}'",
    'token: "{}"',
    "SECRET_KEY={}",
    "auth={}",
    '"client_key": "{}"',
    "X-Api-Key: {}",
]
_PASSWORD_CUES = [
    "password: {}",
    "pwd={}",
    "DB_PASS={}",
    'passphrase = "{}"',
    "Passwort: {}",
    '"pass": "{}"',
]
_DIGEST_CUES = [
    "commit {}",
    "sha256: {}",
    "md5={}",
    'checksum = "{}"',
    "request_id={}",
    'etag: "{}"',
    "/files/{}.png",
]
_NON_SECRET_CUES = [
    "name: {}",
    'title = "{}"',
    "host={}",
    '"type": "{}"',
    "Note: {}",
    "user={}",
    f"{_NAME}: {{}}",
]
_RANDOM_STRING_TEMPLATES = [
    A * 20,
    A * 32,
    B * 40,
    H * 32,
    H * 40,
    V * 40,
    f"{B * 22}==",
]
_KEY_BODY_TEMPLATE = "\n".join([B * 64] * 2)
_JWT_TEMPLATE = f"eyJ{A * 17}.eyJ{A * 30}.{A * 24}"
_URL_CREDENTIAL_CUES = [
    f"{scheme}://{_NAME}:{{}}@{_HOST}/db" for scheme in ("https", "mysql")
]

_SECRET_FAMILIES = [
    _TemplateFamily(
        "secret",
        _RANDOM_STRING_TEMPLATES,
        [*_KEY_CUES, 'TOKEN = "{}"', "Authorization: Bearer {}", "my key is {}"],
    ),
    _TemplateFamily("secret", _RANDOM_STRING_TEMPLATES, _KEY_CUES),
    _TemplateFamily(
        "secret",
        [f"ghp_{A * 36}", f"sk_live_{A * 24}", f"AKIA{U * 8}{D * 2}{U * 6}"],
        [*_NO_CUES, *_KEY_CUES],
    ),
    _TemplateFamily(
        "secret",
        [f"xoxb-{D * 11}-{A * 24}", f"AIza{A * 35}", _JWT_TEMPLATE],
        ["{}", "key={}"],
    ),
    _TemplateFamily(
        "secret",
        [P * 8, P * 12, P * 16, f"{U}{_NAME}{D * 2}!", f"{_HOST}{D * 4}"],
        _PASSWORD_CUES,
    ),
    _TemplateFamily("secret", [A * 10, f"{_NAME}{D * 3}"], _URL_CREDENTIAL_CUES),
    _TemplateFamily(
        "secret",
        [_KEY_BODY_TEMPLATE],
        [f"-----BEGIN {kind}PRIVATE KEY-----\n{{}}\n-----END" for kind in ("", "RSA ")],
    ),
    _TemplateFamily(
        None,
        [_KEY_BODY_TEMPLATE],
        [
            f"-----BEGIN {kind}-----\n{{}}\n-----END"
            for kind in ("PUBLIC KEY", "CERTIFICATE")
        ],
    ),
    _TemplateFamily(None, _RANDOM_STRING_TEMPLATES, _DIGEST_CUES),
    _TemplateFamily(
        None,
        [D * 16, D * 20, "-".join([D * 4] * 4), f"+{D * 15}"],
        [*_NO_CUES * 3, *_REFERENCE_CUES],
    ),
    _TemplateFamily(
        None,
        ["-".join(H * count for count in (8, 4, 4, 4, 12))],
        [*_NO_CUES, *_DIGEST_CUES, "id: {}"],
    ),
    _TemplateFamily(
        None,
        [
            "<your-key-here>",
            "x" * 20,
            "********",
            f"${{{U * 7}}}",
            "YOUR_API_KEY",
            f"os.environ[{U * 5}]",
            "required",
        ],
        [*_KEY_CUES, *_PASSWORD_CUES, f"https://{_NAME}:{{}}@{_HOST}"],
    ),
    _TemplateFamily(
        None,
        [
            _NAME + _HOST,
            f"{_HOST}.com",
            f"20{D * 2}-0{N}-1{D}",
            f"{D}.{D * 2}.{D}",
            D * 8,
        ],
        _NON_SECRET_CUES,
    ),
    _TemplateFamily(
        None,
        [
            f"get{U}{L * 7}{U}{L * 8}By{U}{L * 4}",
            f"{_NAME}_{_HOST}_v{D}_{L * 6}",
            f"usr/{_NAME}/{_HOST}{D}/{L * 5}",
        ],
        [*_NO_CUES, *_NON_SECRET_CUES, "{}()", f"https://{_HOST}.org/{{}}"],
    ),
]


def generate_personal_data_labels(
    spark: SparkSession, num_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `text` and `spans` training rows for `fit_personal_data_model`."""
    return _generate_labelled_texts(spark, _PERSONAL_DATA_FAMILIES, num_rows, seed)


def generate_secret_labels(
    spark: SparkSession, num_rows: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate `text` and `spans` training rows for `fit_secret_model`."""
    return _generate_labelled_texts(spark, _SECRET_FAMILIES, num_rows, seed)


def _generate_labelled_texts(
    spark: SparkSession, families: list[_TemplateFamily], num_rows: int, seed: int
) -> DataFrame:
    alphabets = from_json(lit(json.dumps(_ALPHABETS)), "map<string, string>")
    schema = "array<struct<kind: string, shapes: array<string>, cues: array<string>>>"
    family_array = from_json(
        lit(json.dumps([family._asdict() for family in families])), schema
    )

    def random_int(upper_bound: Column, *salts: Column | str) -> Column:
        return pmod(xxhash64("id", lit(seed), *map(lit, salts)), upper_bound).cast(
            "int"
        )

    def random_choice(options: Column, salt: str) -> Column:
        return options[random_int(size(options), salt)]

    def render_template(template: Column, salt: str) -> Column:
        def render_char(char: Column, position: Column) -> Column:
            alphabet = coalesce(try_element_at(alphabets, char), char)
            return substr(
                alphabet, random_int(length(alphabet), salt, position) + 1, lit(1)
            )

        return replace(
            array_join(transform(split(template, ""), render_char), ""),
            lit(_EMPTY_MARKER),
        )

    cue_parts = split(random_choice(col("cues"), "cue"), r"\{\}")
    words_before, words_after = (
        repeat(lit(W), random_int(lit(40), side)) for side in ("before", "after")
    )
    parts_df = (
        spark.range(num_rows)
        .select("id", inline(array(random_choice(family_array, "family"))))
        .select(
            "kind",
            ltrim(
                render_template(concat_ws(" ", words_before, cue_parts[0]), "before")
            ).alias("before"),
            render_template(random_choice(col("shapes"), "shape"), "value").alias(
                "value"
            ),
            rtrim(
                render_template(concat_ws(" ", cue_parts[1], words_after), "after")
            ).alias("after"),
        )
    )
    span = expr(
        "named_struct('start', length(before), 'end', length(before) + length(value), 'kind', kind)"
    )
    spans = when(col("kind").isNotNull(), array(span)).otherwise(array())
    return parts_df.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
