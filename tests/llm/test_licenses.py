"""Check that the filtered join matches a brute-force comparison of blocks and templates."""

import re
import textwrap
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql.functions import col

from tagloom.llm import licenses
from tagloom.llm.expressions import lower_ascii
from tagloom.llm.license_texts import PHRASES, TEMPLATES
from tagloom.llm.licenses import PARAGRAPHS, WORD, scan_licenses
from tagloom.llm.queries_sql import LICENSE_LABELS
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.plans import recorded_plans
from tests.support import to_multiset


def tokenize_words(text: str) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())


def lcs_length(window: list[bytes], template: list[bytes]) -> int:
    lengths = [0] * len(template)
    for pos in (template.index(word) for word in window if word in template):
        lengths[pos] = 1 + max(lengths[:pos], default=0)
    return max(lengths)


def compute_window_scores(
    words: list[bytes], templates, threshold: str
) -> list[tuple[Fraction, str]]:
    stride = max(len(tokenize_words(text)) for _, text in templates)
    scores = []
    for label, text in templates:
        template = list(dict.fromkeys(tokenize_words(text)))
        size = len(template)
        for window in (
            words[start : start + 2 * stride] for start in range(0, len(words), stride)
        ):
            if size >= 10 or lcs_length(window, template) >= Fraction(threshold) * size:
                scores.append((Fraction(len(set(window) & set(template)), size), label))
    return scores


def reference_scan(doc_id, text, templates=TEMPLATES, threshold="0.9") -> tuple:
    words = tokenize_words(text or "")
    phrase_hits = [
        (pos, label)
        for label, phrase in (
            (label, tokenize_words(phrase)) for label, phrase in PHRASES
        )
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    scores = [
        (Fraction(len(block & template), len(template)), label)
        for block in (set(tokenize_words(line)) for line in (text or "").split("\n"))
        for label, template in (
            (label, set(tokenize_words(text))) for label, text in templates
        )
    ]
    scores += compute_window_scores(words, templates, threshold)
    all_hits = [(1, label) for _, label in phrase_hits] + [
        s for s in scores if s[0] >= Fraction(threshold)
    ]
    positions = [pos for pos, _ in phrase_hits]
    labels = (
        ",".join(sorted({label for _, label in hits}))
        for hits in (phrase_hits, all_hits)
    )
    score = float(max(all_hits, default=[0])[0])
    position_bounds = min(positions, default=None), max(positions, default=None)
    return doc_id, len(words), len(phrase_hits), *position_bounds, *labels, score


def test_scan_matches_hand_computed_results(spark):
    rows = [
        (1, "Text.\nALL rights\nreserved; CC-BY, cc by"),
        (2, "Intro\nReleased under the MIT License."),
        (3, "Released under the\nMIT License. All rights, é reserved. Acc by cc bye"),
        (4, "See the GNU General Public License, version 3."),
    ]
    assert sorted(scan_licenses(create_documents_df(spark, rows)).collect()) == [
        (1, 8, 3, 1, 6, "cc-by,reserved", "cc-by,reserved", 1.0),
        (2, 6, 0, None, None, "", "mit", 1.0),
        (3, 13, 0, None, None, "", "mit", 1.0),
        (4, 8, 1, 3, 3, "gpl", "gpl,gpl-3.0", 1.0),
    ]
    wrapped_df = scan_licenses(
        create_documents_df(spark, rows[2:3]), phrases=[], block_end=PARAGRAPHS
    )
    assert wrapped_df.first().labels == "mit"


@pytest.mark.parametrize("label", ["mit", "bsd"])
def test_detects_notice_wrapped_at_80_columns_at_any_offset(spark, label):
    notice = max((text for name, text in TEMPLATES if name == label), key=len)
    texts = [
        f"{generate_text(n, n)}\n{line_end.join(textwrap.wrap(notice, 80))}\n{generate_text(n_after, n)}"
        for n in range(70)
        for line_end, n_after in (("\n", 0), ("\r\n * ", 5), ("\n\n", 100))
    ]
    result_df = scan_licenses(create_documents_df(spark, list(enumerate(texts))))
    assert to_multiset(result_df.select("labels", "score")) == {
        (label, 1.0): len(texts)
    }


def test_detects_every_template_with_one_word_per_line(spark):
    rows = [(n, text.replace(" ", "\n")) for n, (_, text) in enumerate(TEMPLATES)]
    actual = sorted(
        scan_licenses(create_documents_df(spark, rows), phrases=[]).collect()
    )
    for row, (label, _) in zip(actual, TEMPLATES, strict=True):
        assert label in row.labels.split(",") and row.score == 1


def test_short_templates_ignore_unrelated_words_on_other_lines(spark):
    # The notices and surrounding text are synthetic.
    rows = [
        (1, "Licensed under the Apache License, Version 2.0.\nMit freundlichen Grüßen"),
        (2, "Chapter 2\nSee the GNU General Public\nLicense, version 3."),
    ]
    actual = sorted(scan_licenses(create_documents_df(spark, rows)).collect())
    assert [row.labels for row in actual] == ["apache-2.0", "gpl,gpl-3.0"]


def test_scan_matches_duckdb_for_wrapped_notices(spark):
    template_words = [text.split() for _, text in TEMPLATES]
    notices = [
        variant
        for words in template_words
        for variant in (words, words[1:], words[::-1])
    ]
    rows = [
        (n, "\n".join([generate_text(n, n), *words])) for n, words in enumerate(notices)
    ]
    docs_df = create_documents_df(spark, rows)
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        assert to_multiset(scan_licenses(docs_df)) == Counter(
            connection.sql(LICENSE_LABELS).fetchall()
        )


def test_scan_matches_reference_for_edge_cases_and_truncated_notices(spark):
    truncated = [" ".join(text.split()[n:]) for _, text in TEMPLATES for n in range(5)]
    rows = make_edge_case_rows() + list(
        enumerate([*truncated, generate_text(50_000, 3) + " all rights reserved"], 100)
    )
    with recorded_plans() as plans:
        actual = to_multiset(scan_licenses(create_documents_df(spark, rows)))
    assert actual == Counter(reference_scan(*row) for row in rows)
    assert any(0.9 <= row[-1] < 1 for row in actual)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_filters_have_no_false_negatives_at_any_threshold(spark, threshold):
    vocabulary = [word for i, word in enumerate(WORDS[:24]) for _ in range(1 + i // 3)]
    templates = [(f"label{n}", generate_text(1 + n, n, vocabulary)) for n in range(25)]
    rows = [
        (
            n,
            "\n".join(
                generate_text((n + line) % 30, 3 * n + line, vocabulary)
                for line in range(3)
            ),
        )
        for n in range(200)
    ]
    result_df = scan_licenses(
        create_documents_df(spark, rows), templates, threshold=float(threshold)
    )
    assert to_multiset(result_df) == Counter(
        reference_scan(*row, templates, threshold) for row in rows
    )


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(create_documents_df(spark, []), [("dashes", "---")])


def test_word_pattern_lists_every_separator_without_ranges():
    all_chars = "".join(map(chr, range(0x3000))).encode().lower().decode()
    actual = re.findall(WORD, "a".join(all_chars))
    assert [word.encode() for word in actual] == tokenize_words("a".join(all_chars))
    assert "-" not in WORD


def test_non_ascii_characters_never_lowercase_to_ascii(spark):
    rows = [
        (code, f"I{chr(code)}")
        for code in range(128, 0x20000)
        if chr(code).isprintable()
    ]
    lowercased = lower_ascii(col("text"), keep_others=False)
    assert (
        create_documents_df(spark, rows)
        .where(~lowercased.rlike(r"\Ai\P{ASCII}+\z"))
        .collect()
        == []
    )


@pytest.mark.parametrize("notice", ["Kept in the kit", "Œuvre libre à Élodie"])
def test_matching_is_case_insensitive_for_ascii_only(spark, notice):
    # The notices are synthetic.
    confusables = [notice.replace("K", "\N{KELVIN SIGN}"), notice.replace("i", "İ")]
    texts = [notice, notice.upper(), notice.lower(), *confusables]
    rows = list(
        enumerate(
            text + suffix for text in texts for suffix in ("", " É", " \N{KELVIN SIGN}")
        )
    )
    result_df = scan_licenses(create_documents_df(spark, rows), [("own", notice)])
    assert to_multiset(result_df) == Counter(
        reference_scan(*row, [("own", notice)]) for row in rows
    )


def test_supports_non_ascii_uppercase_block_delimiter(spark):
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "oneÉtwoéstill")]), block_end="É"
    )
    assert result_df.first().n_words == 2


def test_texts_with_only_common_template_words_skip_windowing_and_join(spark):
    # The texts are synthetic.
    common_text = "\n".join(
        generate_text(50, n, "the of and to in is a this rain".split())
        for n in range(3)
    )
    rows = [(0, f"{common_text}\nReleased under the\nMIT License"), (1, None), (2, "")]
    rows += [(3, common_text), (3, common_text), (None, common_text)]
    with (
        patch.object(licenses, "settle", wraps=licenses.settle) as materialize_spy,
        patch.object(licenses, "_matches", wraps=licenses._matches) as join_spy,
    ):
        actual = to_multiset(scan_licenses(create_documents_df(spark, rows)))
    assert actual == Counter(reference_scan(*row) for row in rows)
    assert [
        row.doc_id for row in materialize_spy.call_args.args[0].collect() if row.windows
    ] == [0]
    assert all(
        {"released", "mit"} & set(row.words)
        for row in join_spy.call_args.args[0].collect()
    )


def test_detects_notice_missing_its_longest_words(spark):
    rows = []
    for words in (tokenize_words(text) for _, text in TEMPLATES):
        longest = sorted(set(words), key=lambda word: (-len(word), word))
        variants = (
            [word for word in words if word not in longest[:n]] for n in range(4)
        )
        rows += [(len(rows), b"\n".join(variant).decode()) for variant in variants]
    actual = to_multiset(scan_licenses(create_documents_df(spark, rows)))
    assert actual == Counter(reference_scan(*row) for row in rows)
    assert any(0.9 <= row[-1] < 1 for row in actual)
