import random
from itertools import product
from os.path import commonprefix

from tests.helpers import get_executed_plan, frame, rows
from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_texts,
    plain_words,
    prose,
    stored,
    with_conflicting_columns,
)
from trisketch.llm import queries
from trisketch.llm.license_templates import LICENSE_NOTICES, TEMPLATES, LicenseTemplate
from trisketch.llm.licenses import scan_licenses


def places(text, phrase):
    words = plain_words(text)
    phrase_words = plain_words(phrase)
    return [
        start
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]


def notices(spark, texts):
    results = collect_by_id(scan_licenses(documents(spark, dict(enumerate(texts)))))
    return [
        [
            finding
            for finding in results[i][1]
            if not TEMPLATES[finding.template].verbatim
        ]
        for i in range(len(texts))
    ]


def test_verbatim_templates_match_brute_force(spark):
    rng = random.Random(0)
    phrases = ["a", "a b", "a b a", "b a b a c", "c c", "b a", "a b"]
    templates = [
        *(LicenseTemplate(phrase, phrase, True) for phrase in phrases),
        LicenseTemplate("none", "?!", True),
    ]
    texts = {i: "-".join(rng.choices("aAbcd", k=rng.randrange(25))) for i in range(200)}
    results = collect_by_id(scan_licenses(documents(spark, texts), templates))
    for doc_id, text in texts.items():
        expected = [
            (start, template_id)
            for template_id, phrase in enumerate(phrases)
            for start in places(text, phrase)
        ]
        assert sorted(
            (finding.first_word, finding.template) for finding in results[doc_id][1]
        ) == sorted(expected)


def test_each_notice_is_located_and_distinguished_from_similar_licenses(spark):
    texts = [
        f"😀 {prose(1, 50)}\n# {notice.upper()}\n{prose(2, 50)}"
        for notice in LICENSE_NOTICES.values()
    ]
    for (label, notice), text, findings in zip(
        LICENSE_NOTICES.items(), texts, notices(spark, texts)
    ):
        assert [(finding.label, finding.coverage) for finding in findings] == [
            (label, 1)
        ]
        assert plain_words(text[findings[0].start : findings[0].end]) == plain_words(
            notice
        )


def test_matches_are_chained_across_small_edits_but_not_large_gaps(spark):
    words = plain_words(LICENSE_NOTICES["mit"])
    edited_words = [*words[:20], "some", "other", "wording", *words[22:50], *words[55:]]
    thirds = [" ".join(words[start : start + 31]) for start in (0, 31, 62)]
    texts = [
        " ".join(edited_words),
        f" {prose(3, 60)} ".join(thirds),
        " x ".join(thirds[::-1]),
        " ".join(words * 3),
    ]
    edited, scattered, reordered, repeated = notices(spark, texts)
    assert [(finding.label, finding.coverage, finding.end) for finding in edited] == [
        ("mit", 1 - 7 / len(words), len(texts[0]))
    ]
    assert scattered == reordered == []
    assert [(finding.first_word, finding.coverage) for finding in repeated] == [
        (i * len(words), 1) for i in range(3)
    ]


def brute_force_max_coverage(words, template, min_match, max_gap):
    """Return the maximum number of template words covered by a chain of maximal matches, using exhaustive search."""
    matches = []
    for text_start, template_start in product(range(len(words)), range(len(template))):
        length = len(commonprefix([words[text_start:], template[template_start:]]))
        if length >= min_match and not (
            text_start
            and template_start
            and words[text_start - 1] == template[template_start - 1]
        ):
            matches.append((text_start, text_start + length, template_start + length))

    def max_gain_after(prev):
        successors = (
            match for match in matches if match > prev and match[0] - prev[1] <= max_gap
        )
        extensions = (
            (min(match[1] - match[0], match[1] - prev[1], match[2] - prev[2]), match)
            for match in successors
        )
        return max(
            (gain + max_gain_after(match) for gain, match in extensions if gain > 0),
            default=0,
        )

    return max(
        (match[1] - match[0] + max_gain_after(match) for match in matches), default=0
    )


def test_chaining_matches_brute_force(spark):
    rng = random.Random(1)
    template = rng.choices("abcdef", k=24)
    fragments = [
        template[start : start + size] for start in range(24) for size in (2, 4, 7)
    ] + [["x"] * 2, ["x"] * 5] * 12
    texts = {i: sum(rng.choices(fragments, k=rng.randrange(8)), []) for i in range(300)}
    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    results = collect_by_id(
        scan_licenses(
            docs, [LicenseTemplate("own", " ".join(template), False)], 3, 4, 0.25
        )
    )
    for doc_id, words in texts.items():
        max_coverage = brute_force_max_coverage(words, template, 3, 4) / len(template)
        assert max(
            (finding.coverage for finding in results[doc_id][1]), default=0
        ) == max_coverage * (max_coverage >= 0.25)


def test_handles_dirty_data(spark):
    data = [
        *edge_case_texts().items(),
        (20, "the MIT"),
        (21, "License"),
        (None, "MIT license"),
        *[(22, "mit_license")] * 2,
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            frame(spark, data, "doc_id BIGINT, text STRING")
        ).coalesce(1)
    )
    assert "Exchange" not in get_executed_plan(result_df)
    expected = [
        (doc_id, len(plain_words(text)), ["mit"] * len(places(text, "mit license")))
        for doc_id, text in data
    ]
    assert sorted(
        rows(result_df.select("doc_id", "n_words", "findings.label")), key=repr
    ) == sorted(expected, key=repr)


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licenses(documents(spark, {})).collect() == []
    assert collect_by_id(scan_licenses(documents(spark, {1: "mit license"}), [])) == {
        1: (2, [])
    }


def test_license_labels_report(spark, data_dir):
    table_dir = str(data_dir / "sf0.01")
    labels_by_name = dict(zip(queries.BASE_LICENSE_NAMES, ("mit", "apache", "gpl")))
    report = collect_by_id(queries.license_labels(spark, table_dir))
    for doc_id, text in stored(table_dir, "documents", "doc_id", "text").items():
        starts = [start for name in labels_by_name for start in places(text, name)]
        labels = sorted(
            label for name, label in labels_by_name.items() if places(text, name)
        )
        *base_fields, all_labels, score = report[doc_id]
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        assert base_fields == [
            len(plain_words(text)),
            len(starts),
            first_start,
            last_start,
            ",".join(labels),
        ]
        assert set(labels) <= set(all_labels.split(",")) and score == bool(all_labels)
        assert ("cc-by-nc" in all_labels) == ("CC BY-NC" in text)
