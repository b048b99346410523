"""Quality rules, line templates, decontamination and mixing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpora import ODD_TEXTS, prose
from ordermill.llm import decontamination, line_templates, mixing, quality
from ordermill.llm.boosting import fit_trees


def plain_repeats(words):
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)})


def test_counts_of_whole_texts():
    text = "one two # three\n\none two # three\nüber $x <a>\n \x0b\n" + "a b c d e f a b c d e"
    counts = dict(zip(quality.COUNTS, quality.text_counts(text), strict=False))
    words = text.split()
    assert counts == {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": 5, "n_dup_lines": 1, "n_repeat_words": plain_repeats(words)
    }
    assert quality.text_counts(None) == quality.text_counts("") == (0,) * 11


def test_trees_learn_a_rule_and_keep_to_their_direction():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 2))
    labels = ((rows[:, 0] < 0.5) ^ (rng.random(3000) < 0.1)).astype(float)
    trees = fit_trees(rows, labels, {0: -1})
    fresh = rng.random((1000, 2))
    assert ((trees.probability(fresh) > 0.5) == (fresh[:, 0] < 0.5)).mean() > 0.95
    steps = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3)])
    assert (np.diff(trees.probability(steps)) <= 1e-12).all()
    assert fit_trees(np.zeros((0, 2)), np.ones(0)).probability(fresh).tolist() == [0.5] * 1000


def test_quality_keeps_prose_and_rejects_symbols(corpus, spark):
    texts = [" ".join(prose(i, 60)) for i in range(60)] + [" ### ".join(prose(i, 60)) for i in range(60, 120)] + ODD_TEXTS
    docs = corpus(texts)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    trees = quality.fit_quality(docs, labels)
    kept = {r.doc_id for r in quality.judge_quality(docs, trees).where("kept").collect()}
    assert kept == set(range(60)) == {r.doc_id for r in quality.keep_good_documents(docs, trees).collect()}
    assert quality.judge_quality(docs.limit(0), quality.fit_quality(docs, labels.limit(0))).count() == 0


def test_recurring_lines_go_except_in_their_first_document(corpus):
    own = [[" ".join(prose(100 * i + k, 9)) for k in range(3)] for i in range(9)]
    texts = ["\n".join([a, f"Page {i} of the made up site", b, "Printed on paper by hand", c]) for i, (a, b, c) in enumerate(own)]
    copied = "\n".join(" ".join(prose(9000 + k, 9)) for k in range(4))
    docs = corpus(texts + [copied] * 8 + ODD_TEXTS)
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert rows[0].text == texts[0]
    assert all(rows[i].text == "\n".join(own[i]) and rows[i].n_chars == len(rows[i].text) for i in range(1, 9))
    assert all(rows[i].text == copied for i in range(9, 17)), "copies of one document are no boilerplate"
    assert [rows[17 + i].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_shared_paragraphs_and_blocks_recur_but_near_copies_do_not(corpus):
    footer, licence = "Made up terms of use apply", ["You may copy this text", "You may change this text", "You may not sell this text"]
    own = [[" ".join(prose(100 * i + k, 30)) for k in range(2)] for i in range(8)]
    texts = ["\n".join([a, "", footer, "", b, *licence]) for a, b in own]
    lines = [prose(7000 + k, 100) for k in range(4)]
    copies = ["\n".join(" ".join(x) for x in [*lines[:3], [*lines[3], f"w{i}"]]) for i in range(8)]
    rows = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(corpus(texts + copies)).collect()}
    assert rows[0] == texts[0]
    assert all(rows[i] == "\n".join([own[i][0], "", "", own[i][1]]) for i in range(1, 8))
    assert [rows[8 + i] for i in range(8)] == copies


@pytest.mark.parametrize("pass_chars", [decontamination.PASS_CHARS, 300])
def test_benchmark_items_are_found_and_clean_texts_left(corpus, spark, pass_chars):
    items = [prose(i, 20 + 3 * i) for i in range(1, 9)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(50, None), (51, "w1 w2")], "item_id long, text string")
    texts = [" ".join(prose(100 + i, 50) + items[i] + prose(200 + i, 50)) for i in range(8)]
    texts += [" ".join(items[0]).upper().replace(" ", ",\n"), " ".join(items[1][:9]), " ".join(items[7][1:])]
    docs = corpus(texts + [" ".join(prose(i, 300)) for i in range(300, 320)] + ODD_TEXTS)
    found = decontamination.benchmark_matches(docs, table, pass_chars).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(8)} | {(8, 0), (10, 7)}
    assert next((r.first_word, r.n_words) for r in found if r.doc_id == 10) == (0, len(items[7]) - 1)
    assert all(r.first_word == 50 for r in found if r.doc_id < 8)
    assert decontamination.drop_contaminated(docs, table).count() == docs.count() - len({r.doc_id for r in found})
    assert decontamination.drop_contaminated(docs, table.limit(0)).count() == docs.count()


def test_rates_bring_domains_to_their_targets(corpus, spark):
    english, german = "the thing with the other thing ", "schöne übung für größere schulung "
    docs = corpus([english * (5 + i % 7) for i in range(60)] + [german * (5 + i % 5) for i in range(15)] + ODD_TEXTS)
    docs = docs.withColumn("rate", F.lit("a clashing name"))
    labelled = spark.createDataFrame([(i, "en" if i < 60 else "de") for i in range(0, 75, 3)], "doc_id long, domain string")
    rows = mixing.mix_to_targets(docs, labelled, {"en": 0.5, "de": 0.5}).collect()
    assert len(rows) == 75 + len(ODD_TEXTS) and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    total = {d: sum(r.rate * r.mix_words * r.membership[d] for r in rows) for d in ("en", "de")}
    assert total["en"] == pytest.approx(total["de"], rel=0.01)
    assert mixing.mix_to_targets(docs.limit(0), labelled).count() == 0
