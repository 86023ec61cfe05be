"""Tests for the secret scanner on handwritten examples. All credentials here are fake."""

import hashlib
import random
import string

import pytest
from pyspark.sql.functions import coalesce, col

from gridmatch.llm.secret_examples import generate_synthetic_findings
from gridmatch.llm.secret_features import FeatureExtractor
from gridmatch.llm.secret_scan import find_common_words, scan_secrets, train_scanner
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support.frames import frame

FINDING_DDL = (
    "value string, before string, after string, path string, is_secret boolean"
)


def _random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
SECRETS_BY_TEMPLATE = {
    "{}": "AKIA" + _random_string(16, string.ascii_uppercase + "234567"),
    "use {} to push": "ghp_" + _random_string(36),
    'token = "{}"': HEX_DIGEST,
    "password={}": HEX_DIGEST[:18],
    "export STRIPE_SECRET='{}'": _random_string(28),
    "mysql://admin:{}@db.example.org/shop": _random_string(14),
    "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----": f"{_random_string(64)}\n{_random_string(41)}==",
    r'"key": "-----BEGIN PRIVATE KEY-----{}-----END"': rf"\n{_random_string(64)}\n{_random_string(22)}==\n",
    "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END": f"Proc-Type: 4,ENCRYPTED\n\n{_random_string(190)}",
    "-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n{}\n-----END": f"{_random_string(128)}\n={_random_string(4)}",
    "redis://:{}@cache.example.org:6379/0": _random_string(15),
    "'password' => '{}',": HEX_DIGEST[:12],
    "<password>{}</password>": HEX_DIGEST[:14],
    "log in with --password {}": HEX_DIGEST[:13],
    "the password is {}": HEX_DIGEST[:15],
}
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_DIGEST}",
    f"sha1: {HEX_DIGEST}",
    "id=123e4567-e89b-12d3-a456-426614174000",
    "password = ${DB_PASSWORD}",
    "api_key: your_api_key_here",
    "password=[REDACTED]",
    "the password is incorrect, and the token requirement stays",
    "limit = DEFAULT_BUFFER_SIZE",
    f"-----BEGIN PUBLIC KEY-----\n{_random_string(64)}\n{_random_string(41)}==\n-----END PUBLIC KEY-----",
    f"-----BEGIN CERTIFICATE-----\n{_random_string(64)}\n-----END CERTIFICATE-----",
    "call 4111111111111111 or write to someone.42@mail.example.com",
    "".join([word for word in VOCABULARY if word.isascii()][100:105]),
]


@pytest.fixture(scope="module")
def scanner(spark):
    dictionary = find_common_words(
        documents(spark, [prose(seed, 2000) for seed in range(20)])
    )
    return train_scanner(generate_synthetic_findings(spark, dictionary), dictionary)


def _redact_texts(docs, scanner, path_col=None):
    scanned_df = scan_secrets(docs, scanner, path_col)
    return [row[0] for row in scanned_df.select(coalesce("redacted", "text")).collect()]


def test_redacts_secrets_and_preserves_non_secrets(spark, scanner):
    def wrap_in_prose(texts):
        return [
            f"😀 {prose(n, 9)} {text} {prose(-n, 9)}" for n, text in enumerate(texts)
        ]

    leaked = [
        template.format(secret) for template, secret in SECRETS_BY_TEMPLATE.items()
    ]
    redacted = [template.format("[REDACTED]") for template in SECRETS_BY_TEMPLATE]
    docs = documents(spark, wrap_in_prose(leaked + NON_SECRET_TEXTS))
    assert _redact_texts(docs, scanner) == wrap_in_prose(redacted + NON_SECRET_TEXTS)


def test_handles_edge_case_rows_and_secrets_at_both_ends_of_long_text(spark, scanner):
    long_template = "password={0} " + prose(0, 400_000) + " token={0}"
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        long_template.format(HEX_DIGEST),
        long_template.format(HEX_DIGEST),
    ]
    docs = documents(spark, texts, ids=[None] * len(texts), sources=[None] * len(texts))
    redacted = _redact_texts(
        add_conflicting_columns(docs, "findings"), scanner, col("source")
    )
    assert redacted == [
        *EDGE_CASE_TEXTS[:-1],
        *[long_template.format("[REDACTED]")] * 2,
    ]


def test_findings_include_offsets_kind_and_digest(spark, scanner):
    [row] = scan_secrets(
        documents(spark, [f"é token={HEX_DIGEST}\n" * 3000]), scanner
    ).collect()
    digest = hashlib.sha256(HEX_DIGEST.encode()).hexdigest()
    expected = [
        (49 * line + 8, 49 * line + 48, "assignment", digest) for line in range(3000)
    ]
    assert [(f.start, f.end, f.kind, f.sha256) for f in row.findings] == expected


def test_learns_path_features_from_labeled_findings(spark):
    labels_by_path = {"deploy/.env": True, "tests/data.py": False, None: None}
    rows = [
        (_random_string(n), "key=", None, *path_label)
        for n in range(20, 60)
        for path_label in labels_by_path.items()
    ]
    scanner = train_scanner(frame(spark, FINDING_DDL, rows), [])
    docs = documents(
        spark, [f"key={_random_string(19)}"] * 2, sources=["app/.env", "tests/other.py"]
    )
    assert _redact_texts(docs, scanner, col("source")) == [
        "key=[REDACTED]",
        f"key={_random_string(19)}",
    ]


def test_redacts_nothing_without_training_data(spark):
    scanner = train_scanner(frame(spark, FINDING_DDL, []), [])
    assert _redact_texts(documents(spark, [f"token={HEX_DIGEST}"]), scanner) == [
        f"token={HEX_DIGEST}"
    ]


def test_common_words_and_dictionary_coverage(spark):
    docs = documents(
        spark, ["River, river. (boat)", None, "boat river stone of x1y", "ant"]
    )
    assert find_common_words(docs, size=3) == ["river", "boat", "ant"]
    assert (
        FeatureExtractor(["river", "verb", "boat"]).coverage("RiverBoat_x7") == 9 / 12
    )
