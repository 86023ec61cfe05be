"""Synthetic training data to bootstrap the secret scanner when no reviewed findings exist.

Random credentials in well-known formats and common false positives are inserted between corpus
words. Each detected candidate is labelled by whether it overlaps an inserted secret.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridmatch.llm.secret_features import find_candidate_spans

# Template syntax: <name:low-high> expands to that many random characters from an alphabet, <name>
# to a random placeholder choice, and <word> to a corpus word. « » delimit a secret.
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "digit": string.digits,
    "capital": string.ascii_uppercase,
    "letter": string.ascii_letters,
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + string.digits + "!#&+?@^_",
}
_PLACEHOLDER_CHOICES = {
    "secret_name": """password passwd pwd secret token api_key apiKey auth_token access_token
        client_secret DB_PASSWORD SECRET_KEY aws_secret_access_key""".split(),
    "hash_name": "commit sha256 md5 checksum etag id request_id revision uuid hash".split(),
    "plain_name": "name host type class module version title Note <word> <word>_<word>".split(),
    "is": ["=", "=", " = ", ": ", '="', ' = "', " = '", '": "', "' => '"],
    "mention": [
        "password is ",
        "token is ",
        "secret is ",
        "--password ",
        "--token ",
        "password>",
    ],
    "end": ["", "", "", '"', "'", ".", ",", "!!", "###", "***"],
    "lead": ["", "", "<secret_name><is>", "<plain_name><is>"],
    "issued": """AKIA<upper:16-16> AKIA<capital:16-16> ASIA<upper:16-16> ghp_<alnum:36-36>
        github_pat_<alnum:22-22>_<alnum:59-59> glpat-<urlsafe:20-20> sk_live_<alnum:24-32>
        xoxb-<digit:11-12>-<digit:12-13>-<alnum:24-24> sk-<alnum:32-48> AIza<urlsafe:35-35>
        eyJ<alnum:17-33>.eyJ<alnum:20-90>.<urlsafe:43-43> hf_<letter:34-34> npm_<alnum:36-36>
        """.split(),
    "random": """<hex:12-64> <hex:12-64> <alnum:10-48> <base64:40-44> <lower:10-32> <typed:8-24>
        <uuid>""".split(),
    "key_start": [r"\n<base64:64-64>\n", "\nDEK-Info: AES-128-CBC,<upper:32-32>\n\n"],
    "key_rest": [
        "<base64:8-64>",
        "<base64:64-64>\n<base64:8-62>==",
        "<base64:200-1600>",
    ],
    "blob": """data:image/png;base64,<base64:60-400> <base64:100-2400> <alnum:100-2400>
        <letter:100-2400>""".split(),
    "uuid": ["<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>"],
    "digest": "<hex:16-32> <hex:32-32> <hex:40-40> <hex:64-64> <uuid> <digit:16-24>".split(),
    "weak": "<word><digit:2-4>! <Word><word><digit:1-4> <Word>_<digit:4-4>".split(),
    "words": """<word><word><word> <word><word><word><word> <Word><word><word><word><word>
        <word><Word><Word><Word> <word>_<word>_<word> <word>-<word>-<word>-<word>
        <word>/<word>/<word>_<digit:1-4> <word>.<word>(<word>)""".split(),
    "prose": "<word><word> <Word><word> <word>-<word> <words> <code>".split(),
    "part": "<Word> <Word> <Word> <Word> Or To Of By Id V2 <capital:2-3>".split(),
    "name": """<Word><part> <Word><part><part> <word><part><part> <part><part><part><part>
        <word><part><part><part><part> <WORD>_<WORD>_<WORD> _<word>_<word><digit:1-2>
        <WORD>_<capital:1-4><digit:1-2>_<WORD> <capital:2-3><digit:1-2><Word>""".split(),
    "code": "<name> <name> <name> <name>.<name> <name>(<word>) <name>[<name> a.<name>(".split(),
    "constant": "<WORD>_<WORD>_<WORD> <WORD>_<capital:2-6>_<capital:2-6>_<WORD>".split(),
    "literal": "<digit:1-4>.<digit:2-4>.<digit:2-4> 0x<hex:4-8> 0x<upper:4-8> #<hex:6-6>".split(),
    "placeholder": """your_api_key_here YOUR-TOKEN-GOES-HERE changeme xxxxxxxxxxxxxxxxxxxx ********
        ${<word>_<word>} {{<word>}} [REDACTED] AKIA<upper:9-9>EXAMPLE get_<word>()""".split(),
}
_SECRET_TEMPLATES = (
    "«<issued>»<end>",
    "<lead>«<issued>»<end>",
    "<lead>«<issued>»<end>",
    "<secret_name><is>«<random>»<end>",
    "<secret_name><is>«<random>»<end>",
    "<secret_name><is>«<random>»<end>",
    "<mention>«<random>»",
    "Authorization: Bearer «<urlsafe:24-64>»",
    "postgres://<word>:«<alnum:8-20>»@<word>.example.com/<word>",
    "-----BEGIN RSA PRIVATE KEY-----\n«M<base64:63-63>\n<key_rest>»\n-----END",
    "-----BEGIN PRIVATE KEY-----«<key_start><base64:64-64><key_rest>»-----END",
)
_BENIGN_TEMPLATES = (
    "<words><end>",
    "<words><end>",
    "<code><end>",
    "<word><is><code><end>",
    "<lead><constant><end>",
    "<secret_name><is><code><end>",
    "<plain_name><is><weak><end>",
    "<digest><end>",
    "<hash_name> <digest><end>",
    "<hash_name><is><digest><end>",
    "<plain_name><is><words><end>",
    "<plain_name><is><word><word><end>",
    "<plain_name><is><literal><end>",
    "<secret_name><is><placeholder><end>",
    "<secret_name>: <word><word> <word>",
    "<mention><prose><end>",
    "https://<word>.example.com/<word>/<words>?<word>=<digit:6-9>",
    "<blob>",
)
# A human-chosen password counts as a secret in config files, but not in tests or documentation.
_WEAK_PASSWORD_TEMPLATE = "<secret_name><is>«<weak>»<end>"
_PRODUCTION_PATH_TEMPLATES = (
    "",
    "",
    "",
    "src/<word>.py",
    "<word>/.env",
    "config/<word>.yaml",
    "<word>.txt",
)
_SAMPLE_PATH_TEMPLATES = ("tests/test_<word>.py", "docs/<word>.md")
# Simulate out-of-vocabulary words: dictionary coverage is never complete, and is zero for some texts.
_UNKNOWN_WORD_RATES = (0.1, 0.2, 1)
_FALLBACK_WORDS = (
    "account create default manager number request service update value".split()
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 8000, seed: int = 0
) -> DataFrame:
    """Return labelled findings from ``count`` synthetic snippets, as input for ``train_scanner``."""
    generator = _SnippetGenerator(dictionary or _FALLBACK_WORDS, random.Random(seed))
    snippets = [generator.snippet() for _ in range(count)]
    texts = pa.array(
        [re.sub("[«»]", "", annotated_text) for annotated_text, _ in snippets]
    )
    rows = []
    for row_index, text, spans in find_candidate_spans(texts):
        annotated_text, path = snippets[row_index]
        start = annotated_text.find("«")
        end = annotated_text.find("»") - 1
        for span in spans:
            is_secret = span.start < end and start < span.end
            rows.append(
                {**span.candidate(text, path)._asdict(), "is_secret": is_secret}
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _SnippetGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words = words
        self._chance = rng
        self._unknown_share = 0

    def snippet(self) -> tuple[str, str]:
        template = self._chance.choice(
            [*_SECRET_TEMPLATES, *_BENIGN_TEMPLATES, _WEAK_PASSWORD_TEMPLATE]
        )
        path = self._chance.choice(
            [*_PRODUCTION_PATH_TEMPLATES, *_SAMPLE_PATH_TEMPLATES]
        )
        self._unknown_share = self._chance.choice(_UNKNOWN_WORD_RATES)
        if template == _WEAK_PASSWORD_TEMPLATE and path in _SAMPLE_PATH_TEMPLATES:
            template = re.sub("[«»]", "", template)
        text = self._filled(f"<word> <word> <word> {template} <word> <word>")
        use_uppercase = "<issued>" not in template and self._chance.random() < 0.1
        return text.upper() if use_uppercase else text, self._filled(path)

    def _filled(self, template: str) -> str:
        return re.sub(r"<(\w+)(?::(\d+)-(\d+))?>", self._value, template)

    def _value(self, placeholder: re.Match) -> str:
        name, min_length, max_length = placeholder.groups()
        if min_length:
            length = self._chance.randint(int(min_length), int(max_length))
            return "".join(self._chance.choices(_ALPHABETS[name], k=length))
        if name in _PLACEHOLDER_CHOICES:
            return self._filled(self._chance.choice(_PLACEHOLDER_CHOICES[name]))
        # Words are sorted by descending frequency, so this biases sampling towards common words.
        word = self._words[int(len(self._words) * self._chance.random() ** 2)]
        if self._chance.random() < self._unknown_share:
            word = "".join(self._chance.sample(word, len(word)))
        return {"word": word, "Word": word.capitalize(), "WORD": word.upper()}[name]
