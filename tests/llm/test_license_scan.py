import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from estate_audit.llm.license_scan import MENTION_TOTALS_SQL, scan_licenses
from estate_audit.llm.license_templates import TEMPLATES, Template
from estate_audit.llm.queries import license_labels
from tests.llm.corpora import (
    LONG_TEXT_WORD_COUNT,
    edge_case_rows,
    documents,
    generate_random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import rows

MIT = next(template.text for template in TEMPLATES if template.label == "mit")


def licenses(spark, texts, **options):
    scanned = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [
        [tuple(match) for match in matches]
        for _, matches in rows(scanned, "doc_id", "licenses")
    ]


def test_detects_every_embedded_template_without_false_positives(spark):
    texts = [
        f"{generate_random_text(1, 20)}\n/* {t.text.upper().replace(' ', chr(10) + ' * ')} */ {generate_random_text(2, 20)}"
        for t in TEMPLATES
    ]
    *individual_matches, combined_matches = licenses(spark, [*texts, " ".join(texts)])
    assert individual_matches == [[(template.label, 20, 1.0)] for template in TEMPLATES]
    assert [label for label, _, _ in combined_matches] == sorted(
        {template.label for template in TEMPLATES}
    )


def test_matches_reworded_notice_unless_fragmented_or_missing_key_phrase(spark):
    reworded = MIT.replace("any person", "every single individual").replace(
        "associated ", ""
    )
    fragmented = MIT.replace(", ", f", {generate_random_text(1, 40)} ")
    fuzzy_matches, *unmatched = licenses(
        spark, [reworded, fragmented, MIT.replace("free of", "at a")]
    )
    assert [
        (label, word_offset, 0.8 < score < 1)
        for label, word_offset, score in fuzzy_matches
    ] == [("mit", 0, True)]
    assert unmatched == [[], []]


def test_frequent_corpus_words_have_lower_weight(spark):
    options = {
        "templates": [Template("own", "alpha beta gamma delta", ("beta gamma",))]
    }
    missing_rare_word, missing_common_word, *_ = licenses(
        spark, ["alpha beta gamma", "beta gamma delta", *["alpha"] * 50], **options
    )
    assert missing_rare_word[0][2] < 0.7 and missing_common_word[0][2] > 0.9


def test_preserves_edge_case_rows(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *edge_case_rows(),
                (8, f"{generate_random_text(1, LONG_TEXT_WORD_COUNT)} {MIT}"),
            ],
        )
    )
    actual = rows(scan_licenses(docs), "doc_id", "licenses", "Score")
    assert len(actual) == docs.count() and actual[-1] == (
        8,
        [("mit", LONG_TEXT_WORD_COUNT, 1.0)],
        "mine",
    )
    assert not any(matches for _, matches, _ in actual[:-1])
    assert scan_licenses(docs.limit(0)).count() == 0


def test_mention_totals_match_reference_sql(spark, medium_corpus, tmp_path):
    edge_case_texts = [
        None,
        "",
        "MIT",
        "license",
        "MIT-License mit_license.",
        "émit license",
        "General\nPublic License apache license",
    ]
    texts = [
        text for (text,) in read_parquet_rows(medium_corpus, "documents", "text")
    ] + edge_case_texts
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", table)
            .execute(MENTION_TOTALS_SQL)
            .fetchall()
        )
    actual = rows(license_labels(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == sorted(expected)
    expected_labels = {
        "",
        "all-rights-reserved",
        "apache,apache-2.0",
        "cc-by-nc-4.0",
        "gpl,gpl-3.0",
        "mit",
    }
    assert {row[6:] for row in actual[: -len(edge_case_texts)]} == {
        (labels, float(bool(labels))) for labels in expected_labels
    }


def test_detects_licenses_from_spdx_tags(spark):
    expected = {
        "// SPDX-License-Identifier: MIT": ["mit"],
        "# SPDX-License-Identifier: LGPL-3.0-or-later": ["lgpl-3.0"],
        "SPDX-License-Identifier: (Apache-2.0 OR MIT)": ["apache-2.0", "mit"],
        "SPDX-License-Identifier: GPL-2.0-only AND BSD-3-Clause": [
            "bsd-3-clause",
            "gpl-2.0",
        ],
        "SPDX-License-Identifier: CC-BY-SA-4.0\nWritten at MIT": ["cc-by-sa-4.0"],
        "Add an SPDX-License-Identifier to each file, says ISC": [],
    }
    texts = [
        f"{generate_random_text(n, 30)}\n{line}\n{generate_random_text(99, 30)}"
        for n, line in enumerate(expected)
    ]
    actual = rows(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "licenses"
    )
    assert [[match.label for match in matches] for _, matches in actual] == list(
        expected.values()
    )
