"""Detect credentials using known patterns and a model that distinguishes random strings from code identifiers."""

from __future__ import annotations

import base64
import binascii
import hashlib
import importlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricesieve.llm.markov import KEY_ALPHABET, RandomnessModel
from pricesieve.llm.rows import (
    LABELLED_SPANS_TYPE,
    add_columns,
    flat_map_batches,
    row_by_row,
    text_of,
)
from pricesieve.llm.spans import LabelledSpan, replace_spans

# Known patterns: an assignment to a credential-like name, an AWS access key ID, and a long hex string.
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_MIN_ASSIGNED_LENGTH = 12

# Access keys and hex strings always fall inside these matches, so one scan finds candidates for them and the model.
_KEY_LIKE = re.compile(
    f"(?<![{re.escape(KEY_ALPHABET)}])[{re.escape(KEY_ALPHABET)}]{{16,}}"
)

_KEY_ENCODINGS = (
    base64.b16encode,
    binascii.hexlify,
    base64.b32encode,
    base64.b64encode,
    base64.urlsafe_b64encode,
)
# Identifier naming styles as (case function, word separator) pairs.
_NAMING_STYLES = (
    (str.lower, ""),
    (str.title, ""),
    (str.upper, ""),
    (str.lower, "_"),
    (str.upper, "_"),
    (str.lower, "-"),
    (str, "/"),
)
_PLAIN_WORD = re.compile(r"\b(?:[A-Za-z]+|[0-9]{1,4})\b", re.ASCII)
# Standard library modules whose member names provide examples of real identifiers.
_CODE_MODULES = """
    argparse ast builtins codecs collections.abc concurrent.futures configparser contextlib csv dataclasses datetime
    decimal email.message functools gettext http.client http.cookiejar importlib.machinery inspect io ipaddress json
    logging logging.handlers mailbox multiprocessing os pathlib pickle queue shutil smtplib socket statistics subprocess
    tarfile tempfile threading traceback types typing urllib.parse urllib.request weakref xml.dom.minidom zipfile
""".split()
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")


def find_secrets(
    docs: DataFrame, model: RandomnessModel | None, *, min_bits: float = 1.0
) -> DataFrame:
    """Add the ``spans`` of detected secrets, as code point offsets, and the ``redacted_text``.

    Known patterns produce the kinds assign (the whole assignment), access and hex. A run of 16 or more key characters
    that they do not fully cover has kind random if ``model`` scores it above ``min_bits`` per character. Spans are
    ordered by start offset, then by kind in that order. If ``model`` is None, only known patterns are detected.

    Null text is treated as empty. Texts are scanned in full regardless of length. Spans of different kinds may
    overlap, in which case they are redacted together. A score equal to ``min_bits`` is not flagged. Rows are scanned
    independently, regardless of id. Empty input produces empty output.
    """

    def scan_text(text: str) -> tuple[list[LabelledSpan], str]:
        spans = sorted(
            _find_secret_spans(text, model, min_bits), key=lambda span: span[1]
        )
        return spans, _redact_text(text, spans)

    return add_columns(
        docs,
        f"spans {LABELLED_SPANS_TYPE}, redacted_text string",
        row_by_row(scan_text),
        text_of(),
    )


def without_known_secrets(text: str) -> str:
    """Redact one string as ``find_secrets`` does without a model, for steps that already have the text in Python."""
    return _redact_text(text, _find_secret_spans(text, model=None, min_bits=0))


def generate_labelled_samples(docs: DataFrame, *, words: int = 4) -> DataFrame:
    """Generate synthetic ``text`` and ``is_random`` training rows for a corpus with no hand-labelled data.

    Each text yields one identifier per naming style, built from up to ``words`` of its words so the model learns the
    corpus languages, and one random string per key encoding, built from its digest. Null and empty texts are skipped.
    """

    def generate_samples(text: str) -> Iterator[tuple[str, bool]]:
        for i, (apply_case, separator) in enumerate(_NAMING_STYLES):
            matches = _PLAIN_WORD.finditer(text, len(text) * i // len(_NAMING_STYLES))
            yield separator.join(
                apply_case(match[0]) for _, match in zip(range(words), matches)
            ), False
        digest = hashlib.sha256(text.encode()).digest()
        for i, encode in enumerate(_KEY_ENCODINGS):
            yield encode(digest[3 * i : 3 * i + 15]).decode(), True

    def process_batch(batch: pa.RecordBatch) -> list:
        return list(
            zip(
                *(
                    sample
                    for text in batch["text"].to_pylist()
                    if text
                    for sample in generate_samples(text)
                )
            )
        )

    return flat_map_batches(
        docs.select(text_of().alias("text")),
        "text string, is_random boolean",
        process_batch,
    )


def generate_code_samples(spark: SparkSession) -> DataFrame:
    """Generate negative training rows from the identifiers in selected stdlib modules, in each naming style."""
    modules = list(map(importlib.import_module, _CODE_MODULES))
    classes = [
        member
        for module in modules
        for member in vars(module).values()
        if isinstance(member, type)
    ]
    names = {
        name
        for namespace in (*modules, *classes)
        for name in vars(namespace)
        if not name.startswith("_")
    }
    styled_names = {
        separator.join(map(apply_case, _NAME_PART.findall(name)))
        for name in names
        for apply_case, separator in _NAMING_STYLES
    }
    texts = sorted(names | styled_names)
    return spark.createDataFrame(
        pa.table({"text": texts, "is_random": [False] * len(texts)})
    )


def _redact_text(text: str, spans: list[LabelledSpan]) -> str:
    return replace_spans(text, ((start, end, "[SECRET]") for _, start, end in spans))


def _find_secret_spans(
    text: str, model: RandomnessModel | None, min_bits: float
) -> list[LabelledSpan]:
    """Return the secret spans in the text, ordered by kind, then start offset."""
    assignments = _ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    spans = [
        ("assign", *match.span())
        for match in assignments
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    ]
    candidates = [match.span() for match in _KEY_LIKE.finditer(text)]
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        spans += [
            (kind, *match.span())
            for candidate in candidates
            for match in pattern.finditer(text, *candidate)
        ]
    if model is None:
        return spans
    matched_mask = np.zeros(len(text), bool)
    for _, start, end in spans:
        matched_mask[start:end] = True
    unmatched = (
        (start, end) for start, end in candidates if not matched_mask[start:end].all()
    )
    return spans + [
        ("random", start, end)
        for start, end in unmatched
        if model.score(text[start:end]) > min_bits
    ]
