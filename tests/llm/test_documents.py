"""Operators on documents, URLs and chats, on small made-up rows with odd cases."""

import gc
import hashlib
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest

from registerlake.llm import fingerprints, jobs
from registerlake.llm.bpe import MergeAutomaton, encode_and_decode
from registerlake.llm.chat import chat_digests, format_chats, read_chats
from registerlake.llm.fingerprints import fingerprint_edits, sample_words
from registerlake.llm.language import UNKNOWN, learn_languages, predict_languages
from registerlake.llm.mixing import mix_documents, plan_mix
from registerlake.llm.token_files import pack, read_token_files, unpack, write_token_files
from registerlake.llm.toxicity import bag, fit, learn_toxicity, score_toxicity
from registerlake.llm.url_filter import filter_urls
from registerlake.llm.words import word_totals

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, start string, score string"
TEXTS = [None, "", "  ", "Hello, hello world! don't 's", "x<|endoftext|>y \x00 ΟΔΟΣ İ é ạ̈", "rrrr rrrrr " * 30,
         "=" * 20_001, "日本語テキスト 한국어 🇩🇪😂😂😂", "a b\u0085c\x1cd", "Ab " * 9000, "Hello, hello world! don't 's"]


def documents(spark, texts=TEXTS, sources=("b", "a", None)):
    return spark.createDataFrame([(i * 2, t, "en", sources[i % len(sources)], 1, "c", "c", "c")
                                  for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(jobs.tokenizer_path())


def test_bpe_equals_the_tokenizers_library(spark, tokenizer):
    found = {r.doc_id: r for r in encode_and_decode(documents(spark), jobs.tokenizer_path()).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        row = found[i * 2]
        assert row.n_tokens == len(ids), text
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest(), text
    assert encode_and_decode(documents(spark, []), jobs.tokenizer_path()).count() == 0


def test_automaton_equals_the_library_on_random_words(tokenizer):
    draw = np.random.default_rng(1)
    automaton = MergeAutomaton(jobs.tokenizer_path())
    for size in draw.integers(1, 40, 1500):
        text = "".join(draw.choice(list("aehtinorsr '.!<>ß1😂")) for _ in range(size))
        assert automaton.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_dropped_automaton_gives_back_its_memory_at_once():
    automaton = MergeAutomaton(jobs.tokenizer_path())
    automaton.encoder.encode("the old house by the river")
    left, position = weakref.ref(automaton), next(iter(automaton.positions.values()))
    gc.disable()
    try:
        del automaton
        assert left() is None and not position
    finally:
        gc.enable()


def test_token_files_round_trip(spark, tokenizer, scratch):
    docs = documents(spark)
    write_token_files(docs.orderBy("text"), jobs.tokenizer_path(), f"{scratch}/set")
    rows = read_token_files(spark, f"{scratch}/set").orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_files(documents(spark, []), jobs.tokenizer_path(), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], [7] * 9])
def test_variable_length_coding_round_trip(values):
    control, data = pack(np.array(values, dtype=np.uint32))
    assert unpack(control, data, len(values)).tolist() == values
    assert len(control) == -(-len(values) // 4)
    assert len(data) == sum(max(1, -(-v.bit_length() // 8)) for v in values)


def test_mix_meets_its_targets(spark):
    texts = ["w " * n for n in (5, 80, 3, 700, 20, 1, 9, 60, 33, 2, 150, 8)] + [None, "", " x\ty\x0bz "]
    rows = plan_mix(documents(spark, texts, ("b", "a", "é", None, "Z"))).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for i, row in enumerate(sorted(rows, key=lambda r: r.doc_id)):
        source = ("b", "a", "é", None, "Z")[i % 5]
        assert row["size"] == len((texts[i] or "").split())
        assert 0 <= row.taken <= 2 * row["size"]
        sizes[source] += row["size"]
        taken[source] += row.taken
        target[source] = row.target
    weights = dict(zip(["Z", "a", "b", "é", None], [5, 2, 1, 5, 2]))
    total = 1.5 * sum(sizes.values())
    capped = set()  # water filling by hand: clamp, share the rest, repeat
    while True:
        rest = total - sum(2 * sizes[s] for s in capped)
        level = rest / sum(w for s, w in weights.items() if s not in capped)
        above = {s for s, w in weights.items() if s not in capped and w * level > 2 * sizes[s]}
        if not above:
            break
        capped |= above
    for s, w in weights.items():
        assert target[s] == pytest.approx(2 * sizes[s] if s in capped else w * level)
        assert abs(taken[s] - target[s]) <= 1
    again = plan_mix(documents(spark, texts, ("b", "a", "é", None, "Z"))).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert plan_mix(documents(spark, [])).count() == 0
    mixed = mix_documents(documents(spark, texts))
    assert mixed.columns == documents(spark, []).columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == pytest.approx(total, rel=0.35)


def likeness(a, b):
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_fingerprints_estimate_weighted_likeness(spark):
    draw = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choice(words, draw.integers(30, 300))) for _ in range(60)]
    texts += [texts[-1], None, "", "short", "短い テキスト"]
    rows = fingerprint_edits(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    errors, prints = [], {}
    for i, row in enumerate(rows):
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(row.fingerprint, text) == text
        if text.split() and after.split():
            errors += [row.near_edited - likeness(text, edited), row.near_next - likeness(text, after)]
    assert rows[59].near_next == 1 and rows[59].fingerprint == rows[60].fingerprint
    assert len(rows[0].fingerprint) == 512 and np.mean([rows[0].fingerprint[i:i + 8] == rows[1].fingerprint[i:i + 8] for i in range(0, 512, 8)]) == rows[0].near_next
    assert rows[61].near_edited == 1 and rows[62].near_next == 0
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08
    assert fingerprint_edits(documents(spark, [])).count() == 0


def test_fingerprints_shuffle_texts_once(spark, monkeypatch):
    plans, write = [], fingerprints.staged

    def ran(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return df

    monkeypatch.setattr(fingerprints, "staged", lambda df, label: write(ran(df), label))
    ran(fingerprint_edits(documents(spark)))
    assert sum(plan.count("partial_min(coalesce(text") for plan in plans) == 1


def test_fingerprints_of_copies_and_rows_without_id(spark):
    rows = [(1, "b c"), (1, "a much longer text of eight words"), (1, None), (None, "lost"), (2, "x y"), (2, "x y"), (3, "k l m n")]
    plain = [(1, ""), (2, "x y"), (3, "k l m n")]
    found, same = (sorted(map(str, fingerprint_edits(spark.createDataFrame(r, "doc_id long, text string")).collect())) for r in (rows, plain))
    assert found == same and len(found) == 3


def test_samples_do_not_depend_on_how_many_a_row_works_out(spark, monkeypatch):
    assert fingerprints.SAMPLES_PER_ROW > 1
    together = sample_words(documents(spark), ["text", "source"]).orderBy("doc_id").collect()
    monkeypatch.setattr(fingerprints, "SAMPLES_PER_ROW", 1)
    assert together == sample_words(documents(spark), ["text", "source"]).orderBy("doc_id").collect()
    assert {len(row.text_samples) for row in together} == {fingerprints.SAMPLES}


def test_language_and_toxicity_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    languages = predict_languages(docs, learn_languages(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    held = languages.where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    big = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scores = score_toxicity(big.join(labels.select("doc_id"), "doc_id"), learn_toxicity(big, labels))
    held = scores.where("held_out").join(labels.select("doc_id", "toxic"), "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in held]) > 0.9
    assert np.mean([r.predicted for r in held if r.toxic]) > 0.8


def test_only_letters_make_a_language(spark):
    texts = ["½ ²", "①", "12 _", "ª", "字", "x½"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    teacher = spark.createDataFrame([(i, "a word or two ½", "en") for i in range(9)], docs.schema)
    found = {r.doc_id: r.lang_pred for r in predict_languages(docs, learn_languages(teacher)).collect()}
    assert [found[i] == UNKNOWN for i in range(len(texts))] == [not any(map(str.isalpha, t)) for t in texts]


def test_rare_languages_are_learnt_among_many_documents(spark):
    # Made-up words: three of 3,000 documents are in the rare language.
    rows = [(i, "zorp quix vlam" if i % 1000 == 1 else f"the house number {i} is old", "xx" if i % 1000 == 1 else "en")
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_languages(docs, learn_languages(docs, max_documents=20)).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang <> lang_pred").count() == 0


def test_toxicity_learns_as_much_from_many_labels():
    # Made-up words: each labelled text holds one of 250 rare words among common ones.
    draw = np.random.default_rng(3)
    words = ["".join(w) for w in draw.choice(list("abcdefghijklmnopqrstuvwxyz"), (650, 8))]
    common, rare = words[:400], words[400:]
    labels = np.arange(4500) % 3 == 0
    texts = [" ".join([*draw.choice(common, 30), rare[i // 3 % 250] if toxic else common[i % 400]])
             for i, toxic in enumerate(labels)]
    model = fit([bag(t) for t in texts], labels.astype(int).tolist())
    totals = word_totals(texts, model.word_weights, 2)
    predicted = totals[:, 0] / totals[:, 1] + model.bias >= 0
    assert predicted[labels].mean() > 0.95 and predicted[~labels].mean() < 0.05


def test_models_on_odd_rows(spark):
    docs, none = documents(spark), documents(spark, [])
    found = {r.doc_id: r for r in predict_languages(docs, learn_languages(docs)).collect()}
    assert len(found) == len(TEXTS)
    assert [found[i].lang_pred for i in (0, 2, 4, 12)] == [UNKNOWN] * 4
    assert predict_languages(docs, learn_languages(none)).where(f"lang_pred = '{UNKNOWN}'").count() == len(TEXTS)
    labels = spark.createDataFrame([(6, 1, None), (6, 0, None), (8, None, 1)], "doc_id long, toxic int, text int")
    for model in (learn_toxicity(docs, labels), learn_toxicity(none, labels.limit(0))):
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in score_toxicity(docs, model).collect())
    assert score_toxicity(none, model).count() == 0


def test_url_rules_and_aliases(spark):
    # Made-up pages: links lead from site to site over several steps.
    link = '<link rel="canonical" href="{}">'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [
        (1, "http://A.Example.ORG/es/1?x", None), (2, "https://example.org/en/14#t", ""), (3, "http://x.org/a", ""),
        (4, "http://notexample.org/es/", ""), (5, "http://x.org", ""), (6, None, ""), (7, "no url", ""), (8, "", None),
        (9, "http://bad.net/1", link("https://mid.net/2")), (10, "http://mid.net/2", refresh("http://a.com/de/3")),
        (11, "http://a.com/de/3", ""), (12, "http://good.net/1", link("http://both.net/")),
        (13, "http://both.net/", link("http://a.com/fr/3")), (14, "http://www.both.net", link("http://b.com/de/4?x")),
        (15, "http://b.com/de/4", ""), (16, "http://lone.net/de/", ""), (16, "http://lone.net/de/", ""),
        (17, "http://moved.net/", ""),
    ]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, rule string")
    moves = spark.createDataFrame([("http://moved.net/", "http://bad.net/1")], "from_url string, to_url string")
    found = {r.page_id: r for r in filter_urls(table, jobs.URL_RULES, moves).collect()}
    rules = {1: "example.org/es/", 2: "example.org/en/1", 3: "org/", 4: "org/", 11: "com/de/", 15: "com/de/"}
    assert {i: r.rule for i, r in found.items() if r.rule} == rules
    blocked = {i for i, r in found.items() if r.verdict == "block"}
    assert blocked == {1, 2, 9, 10, 11, 14, 15, 17}
    assert (found[1].host, found[1].path) == ("a.example.org", "/es/1") and (found[5].host, found[5].path) == ("x.org", "")
    assert all((found[i].host, found[i].path) == ("", "") for i in (6, 7, 8))
    assert filter_urls(table, jobs.URL_RULES).count() == len(pages)
    assert filter_urls(table.limit(0), jobs.URL_RULES).count() == 0


def test_only_linked_addresses_are_aliases(spark):
    # Made-up pages: random links between addresses that look alike.
    draw = np.random.default_rng(8)
    urls = [f"http://{h}/{p}{q}" for h in ("shop.net", "www.shop.net", "m.net", "a.com", "net")
            for p in ("", "item", "item.html", "de/1", "fr/1") for q in ("", "?id=1", "?id=2")]
    links = [(u, str(draw.choice(urls))) if draw.random() < 0.3 else (u, "") for u in urls]
    pages = [(i, u + "#part" * (i % 2), f'<link rel="canonical" href="{to}">' if to else "") for i, (u, to) in enumerate(links)]
    component = smallest_reachable(range(len(urls)), [(i, urls.index(to)) for i, (_, to) in enumerate(links) if to])
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), jobs.URL_RULES).collect()
    rule = ["allow" if "com/fr/" in u else "block" if "com/de/" in u else None for u in urls]
    for r in found:
        others = {rule[j] for j in range(len(urls)) if component[j] == component[r.page_id]} - {None}
        assert r.verdict == (rule[r.page_id] or min(others, default="allow")), urls[r.page_id]


def smallest_reachable(ids, linked):
    """Component of each position, by following links until nothing changes."""
    label, before = list(ids), None
    while label != before:
        before = list(label)
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_relative_links_lead_to_their_pages(spark):
    # Made-up pages: each links to a blocked one in another form.
    link = '<link rel="canonical" href="{}">'.format
    pages = [(1, "http://one.net/x", link("//a.com/de/1")), (2, "http://two.net/d/x", link("page.html")),
             (3, "http://two.net/d/page.html", link("http://a.com/de/2")), (4, "http://four.net/d/e/x", link("../y")),
             (5, "http://four.net/d/y", link("http://a.com/de/3")), (6, "http://six.net/d/x", link("/y")),
             (7, "http://six.net/y", link("http://a.com/de/4")), (8, "http://free.net/x", link("//[bad"))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in filter_urls(table, jobs.URL_RULES).collect()}
    assert found == {i: "allow" if i == 8 else "block" for i in range(1, 9)}


def test_chats_round_trip(spark):
    # Made-up turns full of control strings.
    odd = ["<|end|>", "<\\|x|\\>", "<|role:user|>\n", "a<|>b", "", "|>", "<", "</s>[INST] ok [/INST]", "é\n😂", "\\", "x" * 50_000]
    chats = [(1, [(r, t) for t in odd for r in ("user", "assistant")]), (2, []), (3, [("we|>ird<|", "a"), ("", "b")]), (4, None)]
    schema = "id long, turns array<struct<role:string,text:string>>"
    back = {r.id: r for r in read_chats(format_chats(spark.createDataFrame(chats, schema), "id"), "id").collect()}
    for i, turns in chats[:3]:
        assert [tuple(t) for t in back[i].turns] == turns
        assert back[i].loss_text == "".join(t for r, t in turns if r == "assistant")
    assert back[4].turns is None
    records = spark.createDataFrame(
        [(1, "q", "a", None, None, None, None, 1), (2, None, None, "do", "it", "done", None, 1),
         (3, None, None, "do", None, "done", None, 1), (4, None, None, None, None, None, [("user", "q"), (None, None)], 1),
         (5, "q", None, None, None, None, None, 1)],
        "id long, prompt string, response string, instruction string, input string, output string,"
        " messages array<struct<role:string,content:string>>, turns int")
    rows = {r.id: r for r in chat_digests(records, "id").collect()}
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows[1].turns_sha256 == digest("user\nq\nassistant\na\n") and rows[1].loss_sha256 == digest("a")
    assert rows[2].turns_sha256 == digest("user\ndo\n\nit\nassistant\ndone\n")
    assert rows[3].turns_sha256 == digest("user\ndo\nassistant\ndone\n") and rows[3].loss_chars == 4
    assert rows[4].turns_sha256 == digest("user\nq\n\n\n") and rows[4].n_turns == 2 and rows[4].loss_chars == 0
    assert rows[5].n_turns is None
