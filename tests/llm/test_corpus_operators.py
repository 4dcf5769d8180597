"""Corpus operators against brute force, round trips and held-out rows, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm import (
    chat,
    html_text,
    language_id,
    license_scan,
    packing,
    quality_ranking,
    quality_rules,
    simhash,
    tokens,
    topk,
)

DOCS = "doc_id long, text string, source string, length long, bits string"  # two names that operators use themselves
MULTI = tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken")
ENGLISH = tokens.vocabulary_path("byte_bpe_50k.tiktoken")


def _words(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta rho sigma tau phi chi psi omega".split()) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [_words(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [None, "", "  \n\t ", "é ñ Ü", "x" * 70_000, _words(rng, 9_000), " " * 60_000 + "end", texts[0], texts[0], texts[1] + " more"]
    texts += ["All rights\nreserved. CC BY, cc-by; general Public license", "Kelvin all rights reserved"]
    return [(n, text, "s1" if n % 3 else None, 7, "b") for n, text in enumerate(texts)] + [(0, texts[0], None, 7, "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_token_round_trip_equals_whole_text_encoding(docs, rows, nothing):
    encoding = tokens.load_encoding(MULTI)
    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    expected = []
    for doc_id, text, *_ in rows:
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode())))
    assert sorted(map(tuple, tokens.round_trip_digests(docs, MULTI).collect())) == sorted(expected)
    assert tokens.round_trip_digests(nothing, MULTI).count() == 0


def test_packing_places_every_token_once(docs, rows, nothing):
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    packed = packing.pack_documents(docs.dropDuplicates(["doc_id"]), ENGLISH, capacity=256, keep_ids=True).cache()
    table = packed.toPandas()
    filled = table.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 256 and len(filled) <= -(-filled.sum() // 256) + 1
    for doc_id, text in {r[0]: r[1] for r in rows}.items():
        own = table[table.doc_id == doc_id].sort_values("piece")
        ids = np.concatenate([np.array(x) for x in own["ids"]])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert (own["length"].iloc[1:] == 256).all()
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(x, "<u4")) for x in own["ids"]]
    sequence = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for row in table.itertuples():
        assert sequence[row.sequence_id][row.offset : row.offset + row.length] == list(row.ids)
    assert packing.pack_documents(nothing, ENGLISH).count() == 0


def test_packing_plans_hold_all_pieces_without_overflow():
    rng = np.random.default_rng(3)
    for capacity in (8, 31, 100):
        counts = np.concatenate(([0], rng.integers(0, 30, capacity)))
        placed = np.zeros(capacity + 1, int)
        for content, n in packing.plan_sequences(counts, capacity):
            assert sum(length * each for length, each in content) <= capacity
            for length, each in content:
                placed[length] += n * each
        assert (placed == counts).all()


def _brute_groups(bits, ids):
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2
    label = ids.copy()
    while True:
        spread = np.where(near, label[None, :], ids.max() + 1).min(1)
        if (spread == label).all():
            return label
        label = spread


def test_near_duplicate_groups_equal_brute_force(docs, nothing):
    found = simhash.near_duplicate_groups(docs.dropDuplicates(["doc_id"])).toPandas()
    bits = np.array([int(x, 16) for x in found["fingerprint"]], np.uint64)
    assert (_brute_groups(bits, found["doc_id"].to_numpy()) == found["component_id"]).all()
    assert (found[found.doc_id.isin([40, 41, 42])]["fingerprint"] == "0" * 16).all()
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_crowded_grid_cells_lose_no_link(spark):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 2**63))
    values = {centre}
    while len(values) < 300:
        values.add(rng.choice(sorted(values)) ^ (1 << int(rng.integers(0, 63))))
    bits = np.array(sorted(values) + rng.integers(0, 2**63, 50).tolist(), np.int64)
    distinct = spark.createDataFrame([(int(b),) for b in bits], "bits long")
    from agora.operators.components import component_labels

    label = {r.id: r.component for r in component_labels(simhash.linked_fingerprints(distinct, crowded=5)).collect()}
    expected = _brute_groups(bits.view(np.uint64), bits)
    assert [label.get(int(b), int(b)) for b in bits] == expected.tolist()


def test_licence_phrases_equal_brute_force_and_notices_are_found(spark, docs, rows, nothing):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
        starts = [at for phrase in license_scan.PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        expected.append((doc_id, len(words), len(starts), min(starts, default=-1), max(starts, default=-1)))
    found = license_scan.scan_licenses(docs).na.fill(-1)
    assert sorted(tuple(r)[:5] for r in found.collect()) == sorted(expected)
    notice = "x Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
    one = license_scan.scan_licenses(spark.createDataFrame([(1, notice), (2, "a copy of this software")], "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in one.collect()} == {1: "mit", 2: ""}
    assert license_scan.scan_licenses(nothing).count() == 0


def test_short_licence_notices_are_found(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "Released under the Apache License 2.0": "apache,apache-2.0",
        "licensed under the Apache License v2.0": "apache,apache-2.0",
        "Licensed under the Apache 2.0 license.": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "apache",
        "Licensed under the MIT License.": "mit",
        "Released under the MIT license": "mit",
        "Licensed under the BSD license": "bsd",
        "Licensed under the BSD 3-Clause License": "bsd",
        "Licensed under the BSD-2-Clause license": "bsd",
        "Licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under the GNU GPL": "gpl",
        "Licensed under the GNU Lesser General Public License": "gpl,lgpl",
        "Licensed under the GNU LGPL": "lgpl",
        "Licensed under the Mozilla Public License, version 2.0": "mpl,mpl-2.0",
        "Licensed under the Mozilla Public License 2.0": "mpl,mpl-2.0",
        "Licensed under the Mozilla Public License": "mpl",
        "Licensed under the ISC License": "isc",
        "Released under the Unlicense": "unlicense",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Licensed under CC BY 4.0": "cc-by",
        "The licensed version 2.0 under the bridge": "",
    }
    table = spark.createDataFrame([(n, f"Some text. {notice} More text.") for n, notice in enumerate(notices)], "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(table).collect()}
    assert {notice: found[n].labels for n, notice in enumerate(notices)} == notices
    assert all((r.score >= 0.6) == bool(r.labels) for r in found.values())


def test_rule_measures_equal_a_plain_count(docs, rows, nothing):
    found = quality_rules.judge(docs).toPandas().sort_values(["doc_id", "n_words"])
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        many = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else None
        covered = {at + i for at, w in enumerate(windows) if many and w in many for i in range(3)}
        expected.append((doc_id, len(words), sum(map(len, words)), len(covered) if many is not None else None))
    got = found[["doc_id", "n_words", "word_chars", "n_repeat_words"]].to_numpy().tolist()
    for own, right in zip(got, sorted(expected, key=lambda r: r[:2]), strict=True):
        assert own[:3] == list(right[:3]) and right[3] in (None, own[3])
    assert quality_rules.judge(nothing).count() == 0


def test_boilerplate_documents_are_rejected_and_copies_are_not(spark):
    rng = random.Random(2)
    banner = _words(rng, 60)
    article = "\n".join(_words(rng, 30) for _ in range(4))
    rows = [(n, f"{banner}\n{_words(rng, 5)}", "s") for n in range(40)]
    rows += [(100 + n, article, "s") for n in range(40)] + [(200 + n, f"{banner}\n{_words(rng, 80)}", "s") for n in range(5)]
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert {n for n in kept if n >= 100} == {n for n, *_ in rows if n >= 100}
    assert len([n for n in kept if n < 100]) == 1  # the first carrier keeps the line


@pytest.mark.parametrize("shared", [1, 2, 5, 10])
def test_every_line_that_pages_share_is_removed(spark, shared):
    rng = random.Random(shared)
    menu = [_words(rng, 60 // shared) for _ in range(shared)]
    rows = [(n, "\n".join([*menu, _words(rng, 5)]), "s") for n in range(60)]
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [r.removed_words for r in sorted(found, key=lambda r: r.doc_id)] == [0] + [60] * 59
    assert [r.doc_id for r in found if r.kept] == [0]


def test_verdicts_do_not_depend_on_files_and_unnamed_hosts_stay_apart(spark):
    rng = random.Random(8)
    shared = _words(rng, 60)
    rows = [(n, f"{shared}\n{_words(rng, 4)}", ("s", None, "")[n % 3]) for n in range(90)]
    verdicts = []
    for parts in (1, 8):
        table = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string, source string").repartition(parts)
        verdicts.append(sorted((r.doc_id, r.kept) for r in quality_rules.judge(table).collect()))
    assert verdicts[0] == verdicts[1] == [(n, n < 3) for n in range(90)]


def test_quality_measures_equal_plain_counts(docs, rows):
    def expected(text):
        words = re.findall(r"[^ \x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^ \x09-\x0D]", line)]
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated, failed

    found = quality_rules.judge(docs).collect()
    measures = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(tuple(r[m] for m in measures) for r in found) == sorted((n, *expected(text)) for n, text, *_ in rows)


def test_quality_ranking_orders_held_out_documents(spark, nothing):
    rng = random.Random(4)
    clean = lambda: ". ".join(_words(rng, rng.randint(5, 15)).capitalize() for _ in range(rng.randint(2, 9)))
    junk = lambda: "$$$ ".join(_words(rng, 30).upper().split())
    table = spark.createDataFrame([(n, clean() if n % 4 else junk()) for n in range(400)], "doc_id long, text string")
    labels = table.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 != 0).alias("good"))
    score = quality_ranking.scorer(quality_ranking.learn(table, labels, "good"))
    held_out = table.where("doc_id >= 300").select("doc_id", score("text").alias("score")).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 != 0) for r in held_out)
    untrained = quality_ranking.scorer(quality_ranking.learn(table, labels.limit(0), "good"))
    assert nothing.select(untrained("text")).count() == 0
    assert all(0 <= r[0] <= 1 for r in spark.createDataFrame([(None,), ("",)], "text string").select(score("text")).collect())


def test_quality_ranking_learns_from_every_label(spark):
    rng = random.Random(8)
    texts = [_words(rng, rng.randint(3, 12)) for _ in range(21_000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    good = [len(text) + rng.randint(0, 40) > 60 for text in texts]
    fitted = quality_ranking.learn(table, spark.createDataFrame(list(enumerate(good)), "doc_id long, good boolean"), "good")
    x = np.array([quality_ranking.features(text) for text in texts])
    assert np.allclose(fitted.mean, x.mean(0)) and np.allclose(fitted.scale, x.std(0), atol=1e-5)
    assert abs(fitted.threshold - np.quantile(fitted.raw(x), 1 - np.mean(good))) < 1e-6


def test_language_models_are_exact_codes_and_tell_languages_apart(spark, docs):
    texts = {"en": "the house is near the river and the old bridge ", "de": "das haus steht an dem fluss und der alten bruecke ",
             "fr": "la maison est près de la rivière et du vieux pont "}
    rng = random.Random(6)
    table = [(n, " ".join(rng.choice(texts[lang].split()) for _ in range(30)), lang) for n, lang in enumerate(list(texts) * 30)]
    known = spark.createDataFrame(table, "doc_id long, text string, lang string")
    models = language_id.learn(known.where("doc_id >= 30"))
    chances = np.exp2(-models.bits.astype(float)).reshape(language_id.SYMBOLS**2, language_id.SYMBOLS, -1)
    assert np.allclose(chances.sum(1), 1, atol=1e-5)
    found = language_id.identify_languages(known.where("doc_id < 30"), models, "lang")
    assert found.where("lang != lang_pred").count() == 0
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, models, "doc_id").collect()}
    assert odd[40] == odd[41] == odd[42] == "und" and odd[43] != "und"


# Made-up chat turns; some imitate the template's control strings.
TURNS = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "a\\b <|x|> \\<| é"), ("user", ""), ("assistant", "<")]


def test_chat_formatting_reads_back_exactly(spark):
    table = spark.createDataFrame(
        [(1, n, role, text) for n, (role, text) in enumerate(TURNS)] + [(2, 0, None, None)], "conv_id long, turn long, role string, text string"
    )
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    loss = "".join(text for role, text in TURNS if role == "assistant")
    assert found[1].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in TURNS))
    assert (found[1].loss_sha256, found[1].loss_chars, found[1].n_turns) == (sha(loss), len(loss), 4)
    assert found[2].turns_sha256 == sha("\n\n")
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_formatted_text_alone_tells_roles_and_texts():
    # Made-up turns whose roles and texts could be taken for one another.
    odd = [("user\nx", "hi"), ("user", "x\nhi"), ("user\\", "\nhi"), ("<|im_end|>\n", "\\"), ("", "\n\\\n"), ("assistant", "<|im_end|>\n<")]
    outputs = [chat.format_turns([turn])[0] for turn in odd]
    assert len(set(outputs)) == len(odd)
    assert [tuple(map(chat.unescape, chat.MARKED_TURNS.read(output))) for output in outputs] == odd
    whole, spans = chat.format_turns(odd)
    assert whole == "".join(outputs) and [chat.unescape(whole[s.text_start : s.text_end]) for s in spans] == [text for _, text in odd]
    # What is rendered turn by turn equals rendering every prefix in full.
    every_prefix = chat.Template(chat.MARKED_TURNS.render)
    assert chat.format_turns(odd, every_prefix) == (whole, spans)


def test_long_conversations_are_formatted_turn_by_turn(spark):
    # Made-up turns; one conversation spans many record batches.
    table = spark.range(25_000).selectExpr("id % 25000 div 24000 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('t', id) AS text")
    formatted = chat.format_conversations(table)
    assert formatted.count() == 25_000
    assert formatted.agg(F.max(F.length("formatted"))).first()[0] < 60
    found = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert sorted(chat.read_back(formatted, in_order=True).collect()) == sorted(found.values())
    for conversation, turns in ((0, range(24_000)), (1, range(24_000, 25_000))):
        whole = "".join(f"{('user', 'assistant')[n % 2]}\nt{n}\n" for n in turns)
        assert (found[conversation].n_turns, found[conversation].turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())


def test_templates_that_rewrite_history_are_reported():
    rewriting = chat.Template(lambda turns: f"{len(turns)} turns: " + " ".join(text for _, text in turns))
    with pytest.raises(chat.HistoryRewritten):
        chat.format_turns(TURNS, rewriting)


@pytest.mark.parametrize("stretch", [40, chat.STRETCH])
def test_templates_that_look_back_further_than_declared_are_reported(stretch):
    # Marks the turn two before the last one, so older turns change when one is added.
    render = lambda turns: "".join(f"{'*' * (at == len(turns) - 3)}{role}: {text}\n" for at, (role, text) in enumerate(turns))
    with pytest.raises(chat.HistoryRewritten):
        list(chat.format_each(TURNS, chat.Template(render, context=1), stretch))
    assert len(list(chat.format_each(TURNS, stretch=stretch))) == len(TURNS)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    matrix = rng.integers(-3, 4, (300, 6)) / 8
    rows = [(n, v.tolist()) for n, v in enumerate(matrix)] + [(900, None), (901, [float("nan")] * 6), (902, [None, 1.0]), (920, [])]
    vectors = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = topk.top_k(vectors, vectors.where("id % 20 = 0"), k=20, vectors_per_block=64, queries_per_block=7).collect()
    whole = np.floor(64 * matrix).astype(int)
    expected = set()
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        best = sorted((-scores[n], n) for n in range(300) if n != query)[:20]
        expected |= {(query, rank, n, -score) for rank, (score, n) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    few = vectors.where("id < 3")
    assert topk.top_k(few, few.where("id = 0"), k=20).count() == 2
    assert topk.top_k(few.limit(0), few.limit(0)).count() == 0


def test_main_text_on_unseen_layouts(spark):
    model = html_text.TreeModel.fit(html_text.layout_examples())
    right = total = 0
    for page in html_text.layout_examples(150, seed=77):
        nodes = html_text.parse(page)
        for node, chance in zip(nodes, model.marginals(nodes), strict=True):
            if node.text:
                total += 1
                right += (chance > 0.5) == node.label
    assert right / total > 0.99
    page = ('<nav><a href="/">Home</a></nav><div class="ad">Buy now.</div><article><h1>A &amp; B</h1><p><b>One\n two<br>three'
            "<p>Four &lt;b&gt;</p><script>var x='</p>'</script></article><footer>&copy; us</footer>")
    table = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<" * 50)], "page_id long, html string")
    texts = {r.page_id: r.text for r in html_text.extract_main_text(table, model, "page_id").collect()}
    assert texts[1] == "A & B\nOne two three\nFour <b>" and texts[2] == texts[3] == ""


# Blocks within an article, made up: what belongs to it, and what does not.
ARTICLE_BLOCKS = [
    ("<ul><li>Red</li><li>Green</li></ul>", ["Red", "Green"]), ("<ol><li>Do this first.</li></ol>", ["Do this first."]),
    ("<div>Text in a plain division.</div>", ["Text in a plain division."]), ("<div class='paragraph'><p>Wrapped.</p></div>", ["Wrapped."]),
    ("<pre>x = 1</pre>", ["x = 1"]), ("<table><tr><td>A</td><td>1</td></tr></table>", ["A", "1"]), ("<h4>Small heading</h4>", ["Small heading"]),
    ("<figure><img src=x><figcaption>A cat</figcaption></figure>", ["A cat"]), ("<dl><dt>Key</dt><dd>Value</dd></dl>", ["Key", "Value"]),
    ("<details><summary>More</summary><p>Text.</p></details>", ["More", "Text."]),
    ("<div class='ad'>Buy this now, it is great.</div>", []), ("<section class='comments'><h3>Comments</h3><p>I like it.</p></section>", []),
    ("<nav><ul><li><a href='/'>Home</a></li></ul></nav>", []), ("<aside><p>Read this as well.</p></aside>", []),
    ("<form><p>Subscribe to our letter.</p></form>", []), ("<div class='related'><a href='/'>Another story</a></div>", []),
]


@pytest.mark.parametrize("page", [
    "<nav><a href='/'>Home</a></nav><article><h1>Title</h1>{}</article><footer>&copy; us</footer>",
    "<div id='wrapper'><div class='menu'><a href='/'>Home</a></div><div class='content'><h1>Title</h1>{}</div><div class='sidebar'>Other.</div></div>",
])
def test_articles_stay_whole(page):
    model = html_text.TreeModel.fit(html_text.layout_examples())
    paragraph = "This is an ordinary paragraph of the article, with some words and then some more."
    for block, expected in ARTICLE_BLOCKS:
        text = model.extract(page.format(f"<p>{paragraph}</p>{block}<p>{paragraph}</p>"))
        assert text.split("\n") == ["Title", paragraph, *expected, paragraph], block


def test_odd_markup_is_read_in_reasonable_time():
    model = html_text.TreeModel.fit(html_text.layout_examples(100))
    names = " ".join(html_text.CONTENT_NAMES + html_text.BOILERPLATE_NAMES)
    assert model.extract(f'<div class="{names}" id="{names}" role="{names}">text</div>') in ("", "text")
    start = time.monotonic()
    assert len(html_text.parse("<center>" * 100_000 + "end")) == 100_002
    assert time.monotonic() - start < 20


@pytest.mark.parametrize(("inside", "text"), [
    ('<svg viewBox="0 0 1 1"/>', ""), ("<math/>", ""), ("<select name='a'>", ""), ("<svg>", ""), ("<template>", ""), ("<noscript>", ""),
    ("<svg><title/><path d='M0 0'/></svg>", ""), ("<template><p>hidden</p></template>", ""), ("<script>var a = '<p>'</script>", ""),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='t'>x = 2</annotation></math>", "x=2 "),
])
def test_embedded_markup_swallows_no_text(inside, text):
    page = f"<article><p>One {inside} two.</p><p>Three.</p></article><footer><select><option>A</option></select><svg></svg></footer>"
    assert [n.text for n in html_text.parse(page) if n.text] == [f"One {text}two.", "Three.", "A"]
