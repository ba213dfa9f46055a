from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from subscriber_analytics.llm.decontamination import contaminated_documents
from subscriber_analytics.llm import decontamination
from subscriber_analytics.llm.domain_loss import domain_losses
from subscriber_analytics.llm.language import Segmenter, detect_language, document_languages, fit_languages, public_pieces
from subscriber_analytics.llm.license_texts import NOTICES
from subscriber_analytics.llm.licenses import aligned, find_licenses
from subscriber_analytics.llm.main_text import extract_main_text, main_text
from subscriber_analytics.llm.toxicity import INSULT, NEGATION, OTHER, REPORT, TARGET, Lexicon, clause_weight, document_toxicity, fit_lexicon, score_toxicity
from tests.llm.conftest import sentence


def held_out(rows, truth):
    return [(r, truth[r["doc_id"]]) for r in rows if r["held_out"] and truth.get(r["doc_id"]) is not None]


def test_language_of_held_out_documents(spark, sf001):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    checked = held_out(document_languages(spark, sf001).collect(), truth)
    assert sum(r["lang_pred"] == lang for r, lang in checked) >= 0.98 * len(checked) > 100


def test_segmentations_are_summed():
    import numpy as np

    model = Segmenter(["a", "ab", "b"], np.array([[0.1], [0.2], [0.3], [0.4]]))
    assert np.allclose(np.exp(model.log_probability(["ab", "aab", "z"]))[:, 0], [0.3 + 0.2 * 0.4, 0.2 * (0.3 + 0.08), 0.1])


def test_language_of_odd_rows(table, odd_rows):
    pieces = public_pieces()
    model = fit_languages(table([(k, sentence(k, 50)) for k in range(9)]), pieces)
    rows = detect_language(table(odd_rows), *model, pieces).collect()
    assert len(rows) == len(odd_rows)
    assert {r["doc_id"]: r["lang_pred"] for r in rows if r["doc_id"]} == {1: "und", 2: "und", 3: "und", 4: "xx", 5: "xx", 6: "xx", 7: "xx", 8: "und"}
    signs = detect_language(table([(1, "½ ² Ⅷ 42")]), *model, pieces).first()
    assert (signs["lang_pred"], signs["lang_score"]) == ("und", 0.0)
    nothing = fit_languages(table([]), pieces)
    assert {r["lang_pred"] for r in detect_language(table(odd_rows), *nothing, pieces).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, sf001):
    truth = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    checked = held_out(document_toxicity(spark, sf001).collect(), truth)
    hits = sum(r["predicted"] and y for r, y in checked)
    assert hits >= 0.8 * sum(y for _, y in checked) and hits >= 0.8 * sum(r["predicted"] for r, _ in checked)


def test_clauses_are_read_whole():
    plain = clause_weight([OTHER, INSULT], [0, 4])
    assert clause_weight([TARGET, OTHER, INSULT], [0, 0, 4]) > plain
    assert clause_weight([NEGATION, OTHER, INSULT], [0, 0, 4]) < plain
    assert clause_weight([REPORT, OTHER, INSULT], [0, 0, 4]) < plain


def test_toxicity_of_odd_rows(table, odd_rows):
    # Insults and a threat made up for the test.
    rows = [*odd_rows, (20, "You idiot, you moron!"), (21, "You will not see me. I will kill you, you scum."), (22, "This is not stupid.")]
    score = {r["doc_id"]: r["toxicity"] for r in score_toxicity(table(rows), Lexicon({}, -2.0)).collect()}
    assert score[20] >= 0.7 and score[21] >= 0.7 and score[22] < 0.7 and score[1] == score[6] < 0.2
    assert fit_lexicon(table([]), table([]).selectExpr("doc_id", "0 AS toxic")).stems == {}


def test_toxicity_prior_counts_all_rows(table, monkeypatch):
    monkeypatch.setattr("subscriber_analytics.llm.toxicity.SAMPLE_DOCUMENTS", 10)
    docs = table([(k, sentence(k, 20)) for k in range(100)])
    assert fit_lexicon(docs, docs.selectExpr("doc_id", "int(doc_id < 20) AS toxic")).prior == pytest.approx(math.log(20 / 80))


PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div class="page"><div class="body"><h2>Title &amp; more</h2><p>First, with   commas,<br>and text<b> in bold.<p>Second.<ul><li>One<li>Two</ul></div>
<div class="sidebar"><p>Many, many, links, here</p></div><div id="comments"><p>A reader, says, this</p></div></div>
<form><p>Sign up, now</p></form><script>var p = "</p>";</script><footer>Foot</footer></body></html>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Title & more\nFirst, with commas, and text in bold.\nSecond.\nOne\nTwo"
    pages = [(1, "u", PAGE, "x"), (2, "u", None, "x"), (3, None, "", "x"), (4, "u", "a < b", "x"), (4, "u", "a < b", "x"), (5, "u", "<p>" * 5000 + "deep", "x")]
    schema = "page_id long, url string, html string, text string"
    got = sorted((r["page_id"], r["text"]) for r in extract_main_text(spark.createDataFrame(pages, schema)).collect())
    assert got == [(1, main_text(PAGE)), (2, ""), (3, ""), (4, "a < b"), (4, "a < b"), (5, "deep")]
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("name", ["content no-sidebar", "long-form", "entry-content has-comments", "with-nav"])
def test_main_text_under_names_about_the_layout(name):
    text = "This is the article, all of it, and it goes on, for a while."
    page = f"<body><div class='{name}'><p>{text}</p></div><div class='site-sidebar'><p>{text}</p></div></body>"
    assert main_text(page) == text


def test_benchmark_passage_under_a_repeated_id(spark, table):
    passage = sentence(70, 40)
    rows = [(1, passage), (1, " ".join(passage.split()[:9]))]
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    for order in (rows, rows[::-1]):
        found = contaminated_documents(table(order).coalesce(1), items).collect()
        assert [(r["doc_id"], r["matched_words"]) for r in found] == [(1, 40)]


def test_main_text_keeps_all_sections():
    texts = [", ".join([f"Part {k}", *["more of it"] * size]) + "." for k, size in enumerate((2, 90, 3, 1))]
    for begin, end in (("<section><div><p>", "</div></section>"), ("<section><p>", "</section>")):
        body = "".join(f"{begin}{text}{end}" for text in texts)
        for tag in ("article", "main"):
            page = f"<body><div><p>Elsewhere</div><div><{tag}>{body}<div class='share'><p>Share</div></{tag}></div></body>"
            assert main_text(page) == "\n".join(texts)


def test_benchmark_passages(spark, table, odd_rows, monkeypatch):
    passage = sentence(50, 40).split()
    replaced = ["other" if k % 5 == 2 else w for k, w in enumerate(passage)]
    broken = ["other" if k % 3 == 2 else w for k, w in enumerate(passage)]
    cut = passage[:28]
    docs = [(k, f"{sentence(k, 30)} {' '.join(p)} {sentence(k + 9, 20)}") for k, p in ((100, passage), (101, replaced), (102, broken), (103, cut))]
    docs += [(104, " ".join(passage).upper()), (104, " ".join(passage).upper())]
    items = spark.createDataFrame([(1, " ".join(passage)), (1, " ".join(passage)), (2, "one"), (3, None), (4, "")], "item_id long, text string")
    want = {(100, 1, 30, 40), (101, 1, 30, 32), (103, 1, 30, 28), (104, 1, 0, 40)}
    for most in (decontamination.BROADCAST_SEEDS, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", most)
        found = contaminated_documents(table(odd_rows + docs), items).collect()
        assert len(found) == 4 and {tuple(r)[:4] for r in found} == want
    assert contaminated_documents(table([]), items).collect() == contaminated_documents(table(docs), items.limit(0)).collect() == []


def test_short_passages_with_any_words_replaced(spark, table):
    """Every choice of replaced words that leaves 80 % of a passage of 6 to 15 words is found."""
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in range(6, 16)}
    changed = [
        (n, " ".join(["before", *("other" if k in out else w for k, w in enumerate(passage)), "after"]))
        for n, passage in items.items()
        for out in combinations(range(n), n - math.ceil(0.8 * n))
    ]
    docs = table([(k, text) for k, (_, text) in enumerate(changed)] + [(-1, " ".join(items[6][1:]))])
    found = contaminated_documents(docs, spark.createDataFrame([(n, " ".join(p)) for n, p in items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, n) for k, (n, _) in enumerate(changed)} | {(-1, 6)}


def test_parts_of_benchmark_passages(spark, table):
    long, short = sentence(60, 40).split(), sentence(61, 12).split()
    parts = {
        1: long[20:],
        2: long[:20] + ["added"] + long[20:],
        3: short[:6] + ["added"] + short[6:],
        4: short[:6] + short[7:],
        5: long[10:23],
        6: long[10:20],
        7: short[:8],
        9: long[:20] + long[21:],
    }
    docs = table([(k, f"{sentence(k, 30)} {' '.join(p)} {sentence(k + 90, 30)}") for k, p in parts.items()] + [(8, " ".join(long[15:]))])
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    found = {tuple(r)[:4] for r in contaminated_documents(docs, items).collect()}
    assert found == {(1, 1, 10, 20), (2, 1, 30, 40), (3, 2, 30, 12), (4, 2, 30, 11), (5, 1, 20, 13), (8, 1, -15, 25), (9, 1, 30, 39)}


def test_license_notices(table, odd_rows):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [*odd_rows, (20, f"{sentence(1, 40)}\n{notice}\n{sentence(2, 9)}\n{notice}"), (21, "Now licensed under the *Apache* Licence, version 2.0"), (22, "the version under")]
    found = sorted(tuple(r) for r in find_licenses(table(rows)).collect())
    assert [f[:4] for f in found] == [(20, "Apache-2.0", 40, 46), (20, "Apache-2.0", 56, 62), (21, "Apache-2.0", 1, 7)]
    assert find_licenses(table([])).collect() == []


def test_license_notice_without_its_rarest_word(table):
    notice = "This work is licensed under the GNU General Public License, version 3."
    changed = notice.replace("General ", "")
    rows = [(1, f"{notice} {sentence(1, 30)} {changed}"), (2, f"{changed} {notice} {changed}"), (3, f"In general: {sentence(2, 40)} the work, the public. {changed}")]
    found = sorted(tuple(r)[:4] for r in find_licenses(table(rows)).collect())
    gpl = "GPL-3.0-only"
    assert found == [(1, gpl, 0, 11), (1, gpl, 42, 52), (2, gpl, 0, 10), (2, gpl, 11, 22), (2, gpl, 23, 33), (3, gpl, 46, 56)]


def test_common_license_notices(table):
    lines = {
        "LicenseRef-All-Rights-Reserved": "Copyright 2020 Example. All rights reserved.",
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
        "CC-BY-4.0-text": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
        "ISC-text": NOTICES["ISC-text"],
        "BSD-3-Clause-text": NOTICES["BSD-3-Clause-text"],
    }
    found = find_licenses(table(list(enumerate(lines.values())))).collect()
    assert [r["license"] for r in sorted(found)] == list(lines)


def test_related_licenses_are_not_named(table):
    lines = [
        "Released under the Artistic License.",
        "Licensed under the Apache License, Version 1.1.",
        "This work is licensed under the GNU General Public License, version 1.",
        "This work is licensed under the GNU Library General Public License, version 2.",
        "Today all human rights are reserved.",
    ]
    assert find_licenses(table(list(enumerate(lines)))).collect() == []


def test_license_notice_in_a_comment(table):
    lines = NOTICES["MPL-2.0-text"].replace("[", "").replace("]", "").split()
    text = "\n".join(["# " + " ".join(lines[k : k + 4]) for k in range(0, len(lines), 4)])
    rows = find_licenses(table([(1, text), (2, "Released under the terms of the MIT License.")])).collect()
    assert [tuple(r)[:4] for r in sorted(rows)] == [(1, "MPL-2.0-text", 1, len(text.split()) - 1), (2, "MIT", 0, 7)]


def longest_common(text, notice):
    """Most words that two sequences share in order, by the full table."""
    row = [0] * (len(notice) + 1)
    for a in text:
        above = row[:]
        for k, b in enumerate(notice, 1):
            row[k] = above[k - 1] + 1 if a == b else max(above[k], row[k - 1])
    return row[-1]


def test_changed_notices_align_like_the_best_of_all_alignments():
    draw = random.Random(3)
    for notice in NOTICES.values():
        notice = notice.split()
        text = [draw.choice(notice) if draw.random() < 0.1 else w for w in notice if draw.random() > 0.05]
        pairs = aligned(text, notice)
        assert all(text[a] == notice[b] for a, b in pairs) and all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        best = longest_common(text, notice)  # repeated words are no anchors, so a few of them can stay without a partner
        assert best - max(1, 0.05 * best) <= len(pairs) <= best


def test_alignment_uses_unique_words_in_order():
    assert aligned([9, 1, 2, 7, 3, 3], [1, 2, 3]) in ([(1, 0), (2, 1), (4, 2)], [(1, 0), (2, 1), (5, 2)])
    assert aligned([3, 1, 2], [1, 2, 3]) == [(1, 0), (2, 1)]


def test_domain_losses(table, odd_rows):
    same = [(k, re.sub("[aeiou]", "o", sentence(k % 5, 80))) for k in range(100, 130)]
    other = [(k, sentence(k, 80)) for k in range(200, 260)]
    docs = table(odd_rows + same + other)
    rows = domain_losses(docs, docs.where("doc_id between 100 and 114").select("doc_id")).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == docs.count() and score[1] is score[2] is score[3] is None
    assert max(score[k] for k, _ in same) < min(score[k] for k, _ in other)
    assert domain_losses(table([]), table([]).select("doc_id")).collect() == []


def test_domain_losses_equal_plain_counts(table, monkeypatch):
    monkeypatch.setattr("subscriber_analytics.llm.domain_loss.BLOCK_WORDS", 100)
    rows = [(k, " ".join(random.Random(k).choices("ab cd ef gh ij".split(), k=k))) for k in range(1, 40)] + [(40, ""), (7, "ab new")]
    wanted = {k for k in range(3, 41, 4)}
    docs = table(rows)
    found = {(r["doc_id"], r["n_words"]): r for r in domain_losses(docs, docs.where(docs.doc_id.isin(wanted)).select("doc_id")).collect()}
    texts = [(k, text.split()) for k, text in rows]
    for column, within in (("corpus_loss", set(range(41))), ("target_loss", wanted)):
        for at, (k, text) in enumerate(texts):
            others = [t for n, (j, t) in enumerate(texts) if j in within and n != at]
            pairs = Counter(p for t in others for p in zip([None, *t], t))
            words = Counter(w for t in others for w in t)
            before, losses = words + Counter({None: sum(map(bool, others))}), []
            for a, b in zip([None, *text], text):
                alone = 0.95 * words[b] / max(1, sum(words.values())) + 0.05 / 2**20
                losses.append(-math.log(pairs[a, b] / before[a] / 2 + alone / 2 if before[a] else alone))
            assert found[k, len(text)][column] == (pytest.approx(sum(losses) / len(losses)) if losses else None)


def test_domain_losses_do_not_tell_members(table):
    """Documents of one kind, each with a name of its own, score alike in the target and outside it."""
    draw = random.Random(4)
    common = [f"word{k}" for k in range(60)]
    docs = table([(k, " ".join(draw.sample(draw.choices(common, k=100) + [f"name{k}"] * 20, 120))) for k in range(200)])
    score = {r["doc_id"]: r["score"] for r in domain_losses(docs, docs.where("doc_id % 2 = 0").select("doc_id")).collect()}
    ranks = sorted(score, key=score.get)
    members = sum(k % 2 == 0 for k in ranks[:100])
    assert 35 <= members <= 65 and abs(sum(s * (-1) ** k for k, s in score.items()) / 100) < 0.05
