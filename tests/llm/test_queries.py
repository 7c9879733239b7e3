"""Test the corpus queries against pure Python references on realistic, edge-case and empty tables."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import cycle

import pytest

from larder.llm import queries
from larder.llm.tables import SCHEMAS
from larder.llm.tokenizer import Tokenizer
from larder.sources.literals import create_literal_df
from tests.llm.corpus import WORD_PATTERN, lower_ascii, read_input_columns
from tests.support import collect_sorted_rows

# Synthetic fragments of credentials and license statements.
TEXT_FRAGMENTS = [
    *"""Token secret api_key = : ' " AKIA ABCDEFGH 0123456789ab abc %41 é ſ 𠮷 _ -""".split(),
    " ",
    "\n",
]
TEXT_FRAGMENTS += [
    "CC BY",
    " cc by ",
    "general public\nlicense",
    " all rights reserved",
    "lesser ",
    "-nc 4.0",
]
SECRET_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@pytest.fixture(scope="module", params=["realistic", "odd", "empty"])
def folder(request, spark, sample_dir, tmp_path_factory) -> str:
    if request.param == "realistic":
        return sample_dir
    rng = random.Random(1)
    tables = dict.fromkeys(SCHEMAS, ())
    if request.param == "odd":
        texts = [
            None,
            "",
            " ",
            "same",
            "same",
            *("".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(500)),
        ]
        tables = {
            "documents": [
                (n, text, None, rng.choice([None, "", "é", "Z"]), None)
                for n, text in enumerate(texts)
            ],
            "labels": [(n, None, rng.choice([0, 1, None])) for n in range(0, 600, 2)],
            "benchmark": list(enumerate(texts[:9])),
            "pages": [(n, text, None) for n, text in enumerate(texts)],
        }
    input_dir = tmp_path_factory.mktemp(request.param)
    for table, rows in tables.items():
        create_literal_df(spark, rows, SCHEMAS[table]).coalesce(1).write.parquet(
            f"{input_dir}/{table}.parquet"
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in sorted(
            read_input_columns(folder, "documents", "doc_id", "text")
        )
    }


def test_shard_assignments_report_size_and_checksum_per_document(spark, folder, texts):
    rows = collect_sorted_rows(queries.shard_assignments(spark, folder))
    assert [row[:3] for row in rows] == [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode())) for n, t in texts.items()
    ]
    assert set(Counter(row[4] for row in rows).values()) <= {
        len(texts) // 8,
        len(texts) // 8 + 1,
    }


def test_secret_findings_include_reference_regex_matches(spark, folder, texts):
    for row, text in zip(
        sorted(queries.secret_findings(spark, folder).collect()),
        texts.values(),
        strict=True,
    ):
        matches = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in SECRET_RULES.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        spans = [
            ":".join(map(str, span))
            for span in sorted(matches, key=lambda span: span[1])
        ]
        assert [row[f"n_{kind}"] for kind in SECRET_RULES] == [
            sum(s[0] == k for s in matches) for k in SECRET_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_assignment_spans_start_at_key_and_sort_by_start_offset(spark, tmp_path):
    # These credentials are synthetic.
    cases = {
        "𠮷 Token = 'abcdef'": "assign:2:17",
        f"secret:{'0f' * 12}": "assign:0:31,hex:7:31",
        f"AKIA{'Q' * 16}TOKEN=abcdef": "access:0:25,assign:20:32",
        f"token=AKIA{'1' * 24}": "assign:0:34,access:6:34,hex:10:34",
        "token=short": "",
    }
    rows = [(n, text, None, None, None) for n, text in enumerate(cases)]
    create_literal_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted_rows(
        queries.secret_findings(spark, str(tmp_path)).select(
            "doc_id", "spans", "base_sha256"
        )
    )
    assert actual == [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(cases.values())
    ]


def test_license_findings_include_reference_phrase_matches(spark, folder, texts):
    for row, text in zip(
        sorted(queries.license_findings(spark, folder).collect()),
        texts.values(),
        strict=True,
    ):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for n in (2, 3)
            for start in range(len(words) - n + 1)
        )
        matches = {
            start: LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        labels = sorted(set(matches.values()))
        assert row[1:5] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (
            row.base_labels == ",".join(labels)
            and set(labels) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


def test_url_verdicts_cover_every_page(spark, folder):
    rows = sorted(queries.url_verdicts(spark, folder).collect())
    for row, (page_id, url) in zip(
        rows, sorted(read_input_columns(folder, "pages", "page_id", "url")), strict=True
    ):
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        assert row[:3] == (
            page_id,
            lower_ascii(host),
            slash + path,
        ) and row.verdict in ("allow", "block")


def test_toxicity_scores_predict_held_out_labels(spark, folder, texts, sample_dir):
    rows = sorted(queries.toxicity_scores(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in texts
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert not any(
        example.doc_id in held_out for row in rows for example in row.evidence
    )
    if folder == sample_dir:
        labels = read_input_columns(folder, "labels", "doc_id", "toxic")
        confusion = Counter(
            (toxic, held_out[doc_id]) for doc_id, toxic in labels if doc_id in held_out
        )
        assert (
            confusion[1, 1] > confusion[1, 0]
            and confusion[0, 1] <= 0.02 * confusion[0, 0]
        )


def test_source_mixture_is_within_one_document_of_each_target(spark, folder, texts):
    rows = sorted(queries.source_mixture(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, len(re.findall(WORD_PATTERN, text))) for doc_id, text in texts.items()
    ]
    assert all(row.taken <= 3 * row.size for row in rows)
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source or "")
    )
    targets_per_weight, total_target = [], 0
    for source, weight in zip(sources, cycle([5, 2, 1])):
        source_rows = [row for row in rows if row.source == source]
        ((size, target),) = {(row.source_size, row.target) for row in source_rows}
        assert size == sum(row.size for row in source_rows) and target <= 3 * size
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        targets_per_weight += [target / weight] * (target < 3 * size)
        total_target += target
    assert targets_per_weight == pytest.approx(
        targets_per_weight[:1] * len(targets_per_weight)
    )
    assert total_target == pytest.approx(sum(row.size for row in rows))


def test_benchmark_leaks_flag_documents_containing_a_full_item(
    spark, folder, texts, sample_dir
):
    items = [
        text
        for (text,) in read_input_columns(folder, "benchmark", "text")
        if len((text or "").split()) >= 8
    ]
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flags = dict(
        queries.benchmark_leaks(spark, folder)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert (
        flags.keys() == texts.keys()
        and all(map(flags.get, contaminated_ids))
        and bool(contaminated_ids) == bool(texts)
    )
    assert folder != sample_dir or sum(flags.values()) <= 1.1 * len(contaminated_ids)


def test_training_sequences_preserve_token_count(spark, folder, texts):
    encode = Tokenizer.from_file().load().encode
    rows = queries.training_sequences(spark, folder).collect()
    assert sum(row.n_tokens for row in rows) == sum(
        len(encode(text)) + 1 for text in texts.values()
    )
