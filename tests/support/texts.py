"""Edge-case JSON payloads. All of them, valid or malformed, are synthetic test data."""

from __future__ import annotations

import random

from tests.support.builders import quote

FIELD_VALUES = [
    *(
        "65000",
        "65000.0",
        "2.50",
        "1E-05",
        "1e-05",
        "1E5",
        "0.0001",
        "0.00001",
        "12345678.9",
    ),
    *(
        "1e15",
        "1e16",
        "1e23",
        "5e-324",
        "1e999",
        "-1e999",
        "1e-999",
        "0.1234567890123456789",
    ),
    *("0", "-0", "0.0", "-0.0", "0e0", "12345678901234567890123", "9" * 2000),
    *(
        "true",
        "false",
        "null",
        '""',
        '" "',
        '"None"',
        '"1.0E-5"',
        '"5.10"',
        '"Infinity"',
    ),
    *(
        r'"a\"b"',
        r'"\\"',
        r'"\\\""',
        r'"\u00e9\n\/"',
        '"é😀"',
        r'"\ud83d\ude00"',
        r'"\u001f"',
    ),
    *("[]", "{}", "[3, 7]", '{"b": [null, " x", "q\\""], "a": 2.5}'),
    *("[1e-05, 12345678.9, 1E22]", '{"1.0E-5": ["1.0E-5", 0.00010]}'),
]

INVALID_JSON = [
    *(
        "",
        " ",
        "{bad",
        '{"k":1',
        '{"k":1} x',
        '{"k":1}}',
        '{"k":1}{"k":2}',
        '{"k":1},{"k":2}',
    ),
    *(
        "{'k':1}",
        '{"k":01}',
        '{"k":NaN}',
        '{"k":-Infinity}',
        '{"k":+1}',
        '{"k":1.}',
        '{"k":.5}',
    ),
    *(
        '{"k":1,}',
        '{,"k":1}',
        '{"k" 1}',
        "{k:1}",
        '{"k":[1,]}',
        '{"k":{"a":tru}}',
        '{"k":1}/**/',
    ),
    *(
        '{"k":"\t"}',
        r'{"k":"\x"}',
        r'{"k":"\u12"}',
        r'{"k":"\u00šš"}',
        "\ufeff{}",
        "{}\u00a0",
    ),
    *("{}\x00", '{},{"end":"end"}]}', '1,"end"]}', "1 2", "nul", "]["),
]

NON_OBJECT_JSON = ["5", "null", "true", '"text"', "[]", "[1]", '[{"k":1}]', " [ ] "]

EDGE_CASE_OBJECTS = [
    *(
        "{}",
        " \r\n{ }\t",
        '{"type":"quote","type":"trade"}',
        '{"type":1,"type":"quote"}',
    ),
    *(
        '{"type":"quote","type":null}',
        r'{"\u0074ype":"escaped"}',
        '{"Type":1," type":2}',
    ),
    *(
        '{"meta":{"type":5}}',
        r'{"note":"\",\"type\":5"}',
        '{"corrupt":"x","values":[]}',
        '{"":1}',
    ),
    quote(depth=[[1.5, 2]] * 20_000),
    quote(note="x" * 200_000),
    quote(**{f"field_{i}": i for i in range(5000)}),
]


def edge_case_messages() -> list[bytes | None]:
    """Return all edge-case payloads, including each ``FIELD_VALUES`` entry in each field type."""
    fields = ("ask_price", "symbol_id", "time_exchange")
    field_cases = [
        f'{{"{field}":{whitespace}{value}}}'
        for field in fields
        for value in FIELD_VALUES
        for whitespace in ("", "\n")
    ]
    payloads = [
        text.encode()
        for text in [*field_cases, *INVALID_JSON, *NON_OBJECT_JSON, *EDGE_CASE_OBJECTS]
    ]
    return [
        *payloads,
        None,
        b'{"symbol_id":"A\xff\xe2\x82"}',
        b'{"type":"\xed\xa0\x80"}',
        b"\xff",
    ]


def corrupted_messages(count: int, seed: int) -> list[bytes]:
    """Return fuzzed quotes, each with up to two characters deleted, inserted or replaced."""
    rng = random.Random(seed)
    originals = [
        quote(),
        quote(ask_price=1e-05, meta={"a": [1, "b\\"]}),
        f"[{quote()}]",
    ]

    def mutate(text: str) -> bytes:
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text))
            new_char = rng.choice(["", *'"\\{}[],:. \n01-+eEué'])
            text = text[:index] + new_char + text[index + rng.randint(0, 1) :]
        return text.encode()

    return [mutate(rng.choice(originals)) for _ in range(count)]
