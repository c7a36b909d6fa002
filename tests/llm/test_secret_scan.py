"""Test secret scanning and redaction. All credentials used here are fake."""

import hashlib
import re
import time

import pyarrow.parquet as pq
import pytest

from fleetmeter.llm import queries
from fleetmeter.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.builders import values
from tests.llm.corpus import documents, random_text, read_shared_rows

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
# Each entry is (kind, regex, capture group whose length is checked, minimum length).
PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def literals(text: str) -> list[tuple[str, str]]:
    return [
        (secret.name, text[secret.start : secret.end])
        for secret in find_secrets(text)
        if secret.kind == "literal"
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('dbPassword = "made up! #1"', [("dbPassword", "made up! #1")]),
        ("signing_key: str = 'made-up-2'", [("signing_key", "made-up-2")]),
        (
            '{"user": "someone", "client_secret": "made\\"up3"}',
            [("client_secret", 'made\\"up3')],
        ),
        (
            "export MYSQL_PWD=m4de!up?4\nexport HOME=/home/someone",
            [("MYSQL_PWD", "m4de!up?4")],
        ),
        ("config['passphrase'] = r'''made\nup 5'''", [("passphrase", "made\nup 5")]),
        ("<password>made*up*6</password>", [("password", "made*up*6")]),
        ("run --api-key=made~up~7", [("api-key", "made~up~7")]),
        ('a := "made up 8"\nb := a\nauthToken := b', [("authToken", "made up 8")]),
        (
            'head = "mad"; tail = "e up"; secret = head + tail + "9!"',
            [("secret", s) for s in ("mad", "e up", "9!")],
        ),
        ("password: ${BASE}\nBASE: made%up%10", [("password", "made%up%10")]),
        (
            'x = "harmless text"\nx = "made up 11"\ntoken = x\nx = "harmless again"',
            [("token", "made up 11")],
        ),
        (
            'x = "made up"\nx = x + " 12"\ntoken = x',
            [("token", "made up"), ("token", " 12")],
        ),
        ("password=madeupxy&Zq9!x#77", [("password", "madeupxy&Zq9!x#77")]),
        ('url = "db?user=me&password=m4de;up&13&page=2"', [("password", "m4de;up&13")]),
        (
            "passphrase: madeupwordsruntogether",
            [("passphrase", "madeupwordsruntogether")],
        ),
        ("DB_PWD=MaDeUpQxZrTpLmWv\n", [("DB_PWD", "MaDeUpQxZrTpLmWv")]),
        ('token = "yourMadeUp14"', [("token", "yourMadeUp14")]),
        (
            "private_key: |\n  made up\n  15\nuser: someone",
            [("private_key", "made up\n  15")],
        ),
        (
            'secret = (\n    "made "\n    "up 16"\n)',
            [("secret", "made "), ("secret", "up 16")],
        ),
        (
            'user, password, port = "someone 1", "made up 17", "80808080"',
            [("password", "made up 17")],
        ),
        ('#define API_KEY "made up 18"', [("API_KEY", "made up 18")]),
        (
            f'x = "{"-" * 999}made up 19"; y = x + x; secret = y',
            [("secret", f"{'-' * 999}made up 19")],
        ),
    ],
)
def test_detects_literals_that_flow_into_sensitive_names(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "made up! #1"; max_tokens = 12345678; tokenizer = "byte-level-50k"; monkey = "banana split 1"',
        'if password == "something 1": token = read_token(); secret = os.environ["NAME"]; api_key = settings.key',
        'password = "<your password>"; token = "${FROM_OUTSIDE}"; secret = "xxxxxxxxxx"; pwd = ""; a = b; b = a',
        'token = "your-token-here"; key: https://host.example/a1\npassword = passwordFromPrompt\nsecret = (a, b)',
        "The secret: patience. The key: practice.",
    ],
)
def test_ignores_non_sensitive_names_calls_placeholders_and_prose(text):
    assert literals(text) == []


def test_exponential_concatenation_and_long_tokens_scan_within_time_limit():
    doubling_chain = (
        'v0 = "made up 1"\n'
        + "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(5000))
        + "secret = v5000"
    )
    start_time = time.process_time()
    assert literals(doubling_chain) == [("secret", "made up 1")]
    assert literals("key " + "z" * 200_000 + " " * 200_000 + "x=" * 50_000) == []
    for fragment in ("a= +", "x!a=", "a, ", "a: |\n ", "a=(", "a=b,c!"):
        assert literals("key " + fragment * 30_000) == []
    assert time.process_time() - start_time < 20


def test_query_preserves_reference_regex_matches(spark, data_dir, tmp_path):
    texts = [doc["text"] for doc in read_shared_rows(data_dir, "documents")]
    texts += [
        None,
        "",
        f"😀é API_KEY' :'{ACCESS_KEY}'",
        "token=secret =12345678",
        "ſecret=12345678",
        "a" * 31,
        "b" * 32,
    ]
    texts += [
        ACCESS_KEY[:15],
        ACCESS_KEY[:16],
        f"{random_text(1, 50_000)} passwd={'0f' * 20}",
    ]
    pq.write_table(
        documents(spark, enumerate(texts)).toArrow(), tmp_path / "documents.parquet"
    )
    rows = values(queries.document_secrets(spark, str(tmp_path)))
    for (_, *counts, digest, spans), text in zip(rows, texts, strict=True):
        matches = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span for *_, span in matches]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("literal")
        ] == expected_spans


def test_redaction_replaces_only_secrets(spark):
    text_with_secrets = (
        f'{ACCESS_KEY} then token = "{"0f" * 20}", x = "made up 1"; secret = x'
    )
    docs = documents(
        spark,
        [(None, text_with_secrets), (1, None), (2, ""), (3, "clean"), (3, "clean")],
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert values(redacted_df, "doc_id", "text") == [
        (None, '<SECRET> then token = "<SECRET>", x = "<SECRET>"; secret = x'),
        *[(1, None), (2, ""), (3, "clean"), (3, "clean")],
    ]
    assert values(scan_secrets(redacted_df), "size(findings)") == [(0,)] * 5
    assert (
        scan_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )
