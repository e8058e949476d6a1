"""The corpus operators against plain versions, exact round trips and held-out labels."""

import base64
import binascii
import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from enrollkit.llm import (components, main_text, mixing, ngram_join, page_archive, prefix_bpe, quality,
                           token_archive, toxicity, vector_duplicates)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = " ".join(f"word{i}" for i in range(60))
#: Null, empty, blank, repeated, one-word and very long texts.
TEXTS = [None, "", " \n\t ", PLAIN, PLAIN, PLAIN + " end", "one", "a b c d e a b c d e f", "x\nx\n \ny\nx", "ß漢字 👍 don't", "la " * 40_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "b", "a"][i % 3], "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_counts(spark, docs):
    labels = spark.createDataFrame([(3, 1), (3, 0), (99, 0), (None, 1), (4, None)], "doc_id long, quality int")
    found = by_id(quality.quality_verdicts(docs, labels))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        runs = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_cutoffs_need_enough_labels_and_hold_their_risk(spark):
    rows = [(i, "en", PLAIN if i % 5 else " ".join(f"w{k}###" for k in range(30)), int(i % 5 > 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    few = quality.fit_cutoffs(quality.measure(df.limit(50)), df)
    cuts = quality.fit_cutoffs(quality.measure(df), df).collect()
    assert few.count() == 0
    assert {c.rule for c in cuts} == {"symbols"} and cuts[0].good_rejected == 0 and cuts[0].bad_rejected == 200
    tail = spark.range(1).select(quality.binomial_tail(*[quality.F.lit(x).cast("long") for x in (2, 10)], 0.3)).first()[0]
    assert abs(tail - sum(c * 0.3**k * 0.7 ** (10 - k) for k, c in ((0, 1), (1, 10), (2, 45)))) < 1e-12


def test_rules_together_hold_their_risk(spark, data_root):
    """Good documents repeat words as often as bad ones; only symbols tell them apart, and every rule costs good documents."""
    pick, rows = random.Random(3), []
    for i in range(6000):
        good = i % 4 > 0
        plain = [f"w{i}x{k}" for k in range(60)]
        if pick.random() < (0.012 if good else 0.5):
            plain[0] += "#" * 40
        if pick.random() < 0.012:
            plain[30:37] = plain[20:27]
        if pick.random() < 0.012:
            plain = [w.upper() for w in plain]
        rows.append((i, "en", " ".join(plain), int(good)))
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    cuts = quality.fit_cutoffs(quality.measure(df), df).collect()
    assert {c.rule for c in cuts} == {"symbols"} and cuts[0].good_rejected < 0.02 * cuts[0].good
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    verdicts = quality.quality_verdicts(docs, labels).where("not base_failed").join(docs.select("doc_id", "lang"), "doc_id").join(labels, "doc_id")
    for r in verdicts.where("quality = 1").groupBy("lang").agg(quality.F.avg(1 - quality.F.col("kept").cast("int")).alias("lost")).collect():
        assert r.lost <= 0.02


def test_quality_symbols_and_verdict(spark):
    rows = [(i, "en", f"{'#' * (i % 2 * 40)}a{i} " + " ".join(f"w{k}" for k in range(20)), 1 - i % 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    found = by_id(quality.quality_verdicts(df, df))
    assert all(r.n_symbols == i % 2 * 40 and r.kept == (i % 2 == 0) for i, r in found.items())


def test_similar_documents_match_all_pairs(spark, docs, odd_dir):
    for df in (docs, table(spark, odd_dir, "documents"), docs.limit(0)):
        found, sets = by_id(ngram_join.similar_documents(df)), {}
        for r in df.select("doc_id", "text").collect():
            w = WORD.findall(r.text or "")
            sets[r.doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        users = collections.defaultdict(list)
        for i, grams in sets.items():
            for g in grams:
                users[g].append(i)
        links, top = collections.Counter(), {i: i for i in sets}
        for i, grams in sorted(sets.items()):
            for j, n in collections.Counter(j for g in grams for j in users[g] if j > i).items():
                if n >= 0.8 * (len(grams) + len(sets[j]) - n):
                    links.update((i, j))
                    low, high = sorted((top[i], top[j]))
                    top = {k: low if t == high else t for k, t in top.items()}
        assert {i: (r.class_id, r.n_links) for i, r in found.items()} == {i: (top[i], links[i]) for i in sets}


def test_repeated_rows_and_missing_ids(spark):
    near = [" ".join(f"word{i}" for i in range(60 + k)) for k in range(3)]
    rows = [(None, near[0]), (1, near[0]), (1, near[0]), (2, near[1]), (3, near[2]), (3, near[2]), (4, None), (4, None)]
    df = spark.createDataFrame([(i, t, "a", t, t) for i, t in rows], "doc_id long, text string, source string, url string, html string")
    found = collections.Counter(map(tuple, ngram_join.similar_documents(df).collect()))
    assert found == {(None, 1, 5): 1, (1, 1, 5): 2, (2, 1, 5): 1, (3, 1, 5): 2, (4, 4, 0): 2}
    files = sorted(token_archive.archived_tokens(df).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in files] == [i for i, _ in rows]
    assert all(b.start == a.start + a.n_tokens for a, b in zip(files, files[1:]))
    assert page_archive.archived_pages(df.where("doc_id > 0").withColumnRenamed("doc_id", "page_id")).count() == 7
    assert collections.Counter(r.doc_id for r in mixing.mixed_documents(df.where("doc_id < 4")).collect()) == {1: 2, 2: 1, 3: 2}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_similar_vectors(spark):
    pick = np.random.default_rng(1)
    base = pick.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + pick.normal(size=8) * 0.12 * (i // 40)).tolist(), i % 3) for i in range(160)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, [float("nan")] * 8, 0), (204, [None] * 8, 0),
             (205, rows[0][1], None), (206, [1.0, 2.0], 0), (207, [], 0)]
    found = by_id(vector_duplicates.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")), "vec_id")
    links = collections.Counter()
    good = [(i, np.float32(v).astype(float), label) for i, v, label in rows[:161]]
    for i, v, label in good:
        links[i] = sum(label == m and i != j and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98 for j, w, m in good)
    assert sum(links.values()) > 2
    assert {i: r.n_links for i, r in found.items()} == {i: links[i] for i, _, _ in rows}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_route_reroutes_shared_documents():
    assert mixing.route({("a", "b"): 10, ("a",): 10}, {"a": 10, "b": 10}) == {("a", "b"): 10, ("a",): 10}
    assert mixing.route({("a",): 10, ("b",): 10}, {"a": 25, "b": 50}) == {("a",): 25, ("b",): 30}
    assert mixing.source_targets({"a": 10, "b": 100, None: 10}) == {"a": 30.0, "b": 60.0, None: 30.0}


def test_mix_is_near_its_targets_and_repeatable(spark, docs, data_root):
    df = table(spark, os.path.join(data_root, "sf0.1"), "documents")
    mix = mixing.mix_sources(df).join(df.select("doc_id", "source"), "doc_id").cache()
    for r in mix.groupBy("source").agg({"taken": "sum", "target": "max"}).collect():
        assert abs(r["sum(taken)"] - r["max(target)"]) < 0.01 * r["max(target)"]
    assert mix.where("taken > 3 * size").count() == 0
    assert sorted(mixing.mix_sources(docs).collect()) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_passes_over_a_very_long_document(spark):
    rows = [(i, "w " * (20 + i % 90), "a") for i in range(600)] + [(600, "w " * 60_000, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = df.select(*[c.alias(n) for n, c in mixing.placed(mixing.F.array("source"), 0).items()])
    sized = sized.withColumn("at", mixing.F.when(mixing.F.col("size") == 60_000, 1 << 40).otherwise(mixing.F.col("at"))).cache()
    (pattern, stretches), = mixing.cuts(sized, {'["a"]': 30_000}).items()
    taken = [r.size for r in sized.collect() if any(a < r.at < b and r.size <= n for a, b, n in stretches)]
    assert 30_000 - 20 < sum(taken) <= 30_000


def test_mix_keeps_documents_without_id(spark):
    rows = [(None, f"{PLAIN} {i}", "a") for i in range(5)] + [(1, PLAIN, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(str, mixing.mixed_documents(df).collect())) == sorted(map(str, df.collect()))


def test_mix_with_clashing_columns(spark, docs):
    extra = docs.withColumns({c: mixing.F.lit(c) for c in ("whole", "blank", "stretches", "pattern", "size", "at", "target")})
    assert mixing.mixed_documents(extra).columns == extra.columns
    assert sorted(mixing.mixed_documents(extra).select(docs.columns).collect(), key=str) == sorted(mixing.mixed_documents(docs).collect(), key=str)


def test_byte_bpe_equals_the_library(spark, docs):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        own = prefix_bpe.encoder(f.read())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=own.ranks, special_tokens={})
    found = by_id(prefix_bpe.encode_documents(docs))
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert tuple(found[i])[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                       hashlib.sha256((text or "").encode()).hexdigest())
    pick = random.Random(3)
    for _ in range(300):
        data = "".join(pick.choice(["the", "in", "é", "  ", "a", "漢", "👍", "aaaa"]) for _ in range(pick.randint(1, 30))).encode()
        table, start = own.prefixes(data), pick.randint(0, len(data))
        assert own.prefixes(data + b"ing", table) == own.prefixes(data + b"ing")
        changed, edited = own.edit(data, table, start, min(len(data), start + 2), b"xy")
        assert edited == own.prefixes(changed)


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    for n in (0, 1, 1023, 1024, 1025, 9000):
        ids = (np.random.default_rng(n).zipf(1.3, n) % 49_000).astype(np.uint32)
        packed = token_archive.pack(ids)
        assert (token_archive.unpack(packed) == ids).all() and (token_archive.unpack(packed, 1, 3) == ids[1024:3072]).all()
    with pytest.raises(ValueError, match="damaged"):
        token_archive.unpack(packed[:-8] + bytes(8))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(token_archive.archived_tokens(docs)), 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(found[i])[1:] == (start, len(ids), binascii.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_archive.archived_tokens(docs.limit(0)).count() == 0


def test_pieces_are_encoded_together():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = []

    class Counted:
        def encode_batch_fast(self, some, **options):
            texts.extend(some)
            return library.encode_batch_fast(some, **options)

    pieces = [f"word{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(400)] + ["10:05", "don't", "0", "\u0301a", "\u00a0", "\u0130"]
    ids, sizes = token_archive.encode_pieces(Counted(), pieces)
    alone = [library.encode(p, add_special_tokens=False).ids for p in pieces]
    assert ids.tolist() == [i for one in alone for i in one] and sizes.tolist() == [len(one) for one in alone]
    assert len(texts) < 50
    assert [len(x) for x in token_archive.encode_pieces(library, [])] == [0, 0]


def test_token_files_of_many_scripts(spark):
    from tokenizers import Tokenizer

    pick = random.Random(7)
    signs = [*"aÉßİıΣςﬀ", *"কয়ড়য়হ়া।", *"हिन्दीक़फ़।", *"ไทย漢字かがヷ한글", "\u0301", "\u0307", "\u093c", *",.'!-(7 \n\u00a0\u3000", "'s", "İ,", "য়।"]
    texts = ["আমার সোনার বাংলা, আমি তোমায় ভালোবাসি। এটা হয়।", "यह ज़रूरी है, पढ़ना। फ़ौरन!", "İSTANBUL BELEDİYESİ, İYİ. KEDİ'nin"]
    texts += ["".join(pick.choices(signs, k=pick.randint(1, 12))) for _ in range(3000)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = by_id(token_archive.archived_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert (found[i].n_tokens, found[i].ids_crc32) == (len(ids), binascii.crc32(np.array(ids, "<u4").tobytes())), text


def test_page_archive(spark):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", "x\r\n\r\nWARC/1.1"), (5, "http://e", "")]
    found = by_id(page_archive.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    refers = {1: 2, 3: 5}
    for i, _, html in pages:
        body = (html or "").encode()
        assert tuple(found[i])[1:] == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                                       "revisit" if i in refers else "response", refers.get(i))


def test_page_archive_finds_payloads_by_their_digest(spark):
    pages = [(None, "http://a", "own"), (None, "http://b", "own"), (7, "http://c", "one"), (7, "http://d", "two"), (None, "http://e", "two"),
             (8, "http://f", "again"), (8, "http://f", "again")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = collections.Counter((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in page_archive.archived_pages(df).collect())
    sha1 = {x: base64.b32encode(hashlib.sha1(x.encode()).digest()).decode() for _, _, x in pages}
    assert found == collections.Counter(
        (i, sha1[x], "revisit" if i is None and x == "two" else "response", 7 if i is None and x == "two" else None) for i, _, x in pages)
    archive = page_archive.PageArchive(spark, page_archive.stored_path(spark, "test-archive"))
    archive.write(df)
    assert sorted(bytes(r.payload).decode() for r in archive.payloads().collect()) == ["again", "one", "own", "two"]
    assert archive.records().count() == len(pages)


def test_main_text():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li>Menu</ul></nav>
        <div class="ad">Buy</div><article><header><h1>Head &amp; more</h1></header><p>First <b>bold</b>&nbsp;text<br>on.<p>Short.
        <aside>Side</aside><form>Name</form><div class="reader-comments"><div>Nice</div></div><p>Last.</article><footer>End</footer>"""
    assert main_text.main_text(page) == "Head & more\nFirst bold text on.\nShort.\nLast."
    loose = "<div><a href=x>Home</a></div>" * 5 + "<div>" + "long text " * 20 + "</div><div>short</div>" + "<div><a>More</a></div>" * 5
    assert main_text.main_text(loose).startswith("long text") and "Home" not in main_text.main_text(loose)
    card = '<article class="card"><h3><a href=x>Other</a></h3><p>A teaser.</p></article>'
    post = "".join(f"<div>{'long text ' * 20}{i}</div>" for i in range(5))
    assert main_text.main_text(f"<div>{post}</div>{card * 4}") == main_text.main_text(post) != ""
    assert main_text.main_text(f"<div>{post}</div><article>{post * 2}</article>") == main_text.main_text(post * 2)
    assert [main_text.main_text(x) for x in (None, "", "<p", "<!-- a", "<article></article>")][:2] == ["", ""]
    assert main_text.main_text("<h1>Closed</h1><p>We open at nine.</p>") == "Closed\nWe open at nine."
    links = "<ul>" + "<li><a href=x>Category</a></li>" * 30 + "</ul>"
    assert main_text.main_text(f"<main>{links}<p>One paragraph.</p>{links}<p>Another.</p></main>") == "One paragraph.\nAnother."
    linked = '<article><h2><a href=x>Title</a></h2><p>Text.</p><div class="notice-period">A month.</div><p><a href=y>Source</a></p></article>'
    assert main_text.main_text(linked) == "Title\nText.\nA month.\nSource"


def test_main_text_of_pages_put_together_from_known_parts():
    pick = random.Random(11)
    words = lambda n: " ".join(pick.choice(["sun", "é&amp;", "rain", "<b>wind</b>", "&lt;fog&gt;", "ice"]) for _ in range(n))
    plain = lambda t: re.sub("</?b>", "", t).replace("&amp;", "&").replace("&lt;", "<").replace("&gt;", ">")
    noise = ['<nav><ul><li><a href="/a">Home</a></ul></nav>', '<div class="ad">Buy this now, it is cheap.</div>', "<script>var a = '<p>no</p>';</script>",
             "<form>Your name <input></form>", "<!-- <p>old</p> -->", '<aside><p>More of this.</p></aside>', '<div class="comments"><p>Nice post, I agree.</p></div>']
    for _ in range(300):
        parts = [words(pick.randint(1, 40)) for _ in range(pick.randint(1, 9))]
        tags = [pick.choice(["p", "h2", "div", "blockquote", "li"]) for _ in parts]
        body = "".join(f"<{t}>{p}</{t}>\n" + (pick.choice(noise) if pick.random() < 0.3 else "") for t, p in zip(tags, parts))
        around = ["".join(pick.choices(noise, k=3)) for _ in range(2)]
        tag = pick.choice(["article", "main"])
        page = f"<html><body>{around[0]}<{tag} id=x>{body}</{tag}>{around[1]}<footer>Imprint and more</footer></body></html>"
        assert main_text.main_text(page) == "\n".join(map(plain, parts))


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<div><b>x</b>", "</script ", "x<b>y</b>", "<!--", "<svg>", "<p class='"])
def test_main_text_takes_time_in_proportion(piece):
    start = time.perf_counter()
    main_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 5


def test_toxicity_on_held_out_texts(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = table(spark, folder, "labels")
    scored = toxicity.toxicity(table(spark, folder, "documents"), labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted for r in scored if r.toxic == 1]) > 0.75
    assert np.mean([r.predicted for r in scored if r.toxic == 0]) < 0.02
    none = toxicity.toxicity(docs, labels.limit(0)).collect()
    assert len(none) == len(TEXTS) and all(r.predicted == 0 for r in none)


def test_toxicity_in_text_without_spaces(spark):
    pick, letters = random.Random(6), "田中山川本木村井石原小大高松野上下内外東西南北"  # texts made up for the test; one run stands for an insult
    texts = ["".join(pick.choices(letters, k=40)) for _ in range(600)]
    texts = [t[:20] + "馬鹿者" * (i % 3 == 0) + t[20:] for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    scored = toxicity.toxicity(df, df).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in scored]) > 0.98


def test_held_out_toxicity_labels_change_no_score(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    hidden = toxicity.held_out(toxicity.F.col("doc_id"))
    other = labels.withColumn("toxic", toxicity.F.when(hidden, 1 - toxicity.F.col("toxic")).otherwise(toxicity.F.col("toxic")))
    before, after = (by_id(toxicity.toxicity(docs, x)) for x in (labels, other))
    assert all(abs(before[i].score - after[i].score) < 1e-9 for i in before)


def test_swapped_terms_lose_their_weight():
    pick = np.random.default_rng(2)
    y = (pick.random(400) < 0.5).astype(np.float32)
    noisy = [np.where(pick.random(400) < p, y, 1 - y) for p in (0.6, 0.8, 0.5)]
    x = np.stack(noisy, axis=1).astype(np.float32)
    swap = np.array([[0, 1, -1]], np.float32)
    free, _ = toxicity.fit_weights(x, y, swap * 0)
    held, _ = toxicity.fit_weights(x, y, swap)
    assert abs(held[1] - held[2]) < 0.2 * abs(free[1] - free[2])
