"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, ids and conversations are made up for these tests.
"""

import contextlib
import io
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postwave.llm import boilerplate, chat, decontamination, fingerprints, jobs, language_id, mixing
from postwave.llm import near_duplicates, token_store, toxicity, warc, words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain".split()


def prose(seed, size):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(size))


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, "en", source(i), len(t or "")) for i, t in enumerate(texts)]
    # Columns that clash with names used inside.
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS label", "2 AS id", "'x' AS key", "3 AS size", "4 AS place")


def odd_texts():
    return [None, "", " \n ", "one", "é ü", prose(1, 40), prose(1, 40), prose(2, 30000), "123 456"]


def shingles(text, width=5):
    found = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_shingle_hashes_stand_for_the_shingles():
    texts = odd_texts() + [prose(3, n) for n in range(9)]
    hashes, stops = words.shingle_hashes(pa.array(texts))
    own = np.split(hashes, stops[:-1])
    assert [len(set(x.tolist())) for x in own] == [len(shingles(t)) for t in texts]
    assert own[5].tolist() == own[6].tolist()


def test_fingerprints_estimate_resemblance_and_merge(spark):
    rows = fingerprints.edit_sensitivity(documents(spark, odd_texts())).orderBy("doc_id").collect()
    texts = [t or "" for t in odd_texts()]
    for i, row in enumerate(rows):
        following, half = texts[(i + 1) % len(texts)], len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + following[:half]
        for other, estimate in ((edited, row.near_edited), (following, row.near_next)):
            a, b = shingles(texts[i]), shingles(other)
            assert abs((len(a & b) / len(a | b) if a | b else 1.0) - estimate) < 0.2
    assert rows[5].fingerprint == rows[6].fingerprint
    parts = spark.createDataFrame([("a", prose(4, 300)), ("a", prose(5, 300)), ("b", None)], "k string, text string")
    merged = {r.k: fingerprints._hashes(r.fingerprint) for r in fingerprints.merge_fingerprints(
        parts.select("k", fingerprints.fingerprint("text").alias("fingerprint")), "k").collect()}
    assert abs(fingerprints.distinct_shingles(merged["a"]) - 592) < 150 and not len(merged["b"])


def test_neighbours_meet_in_even_blocks_despite_a_far_off_id(spark):
    ids = [-(10 ** 12), *range(0, 60_000, 3), 2 ** 62]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    sizes = [r["count"] for r in fingerprints.with_blocks(docs).groupBy("block").count().collect()]
    assert max(sizes) <= 1.5 * fingerprints.BLOCK_DOCUMENTS
    found = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert found == {a: f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}


def test_probability_jaccard_matches_its_definition():
    rng = np.random.default_rng(1)
    for _ in range(30):
        a, b = (np.sort(rng.integers(0, 12, rng.integers(1, 30)).astype(np.uint64)) for _ in "ab")
        x, y = ({int(k): int((s == k).sum()) for k in s} for s in (a, b))
        keys = set(x) | set(y)
        slow = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in keys) for d in set(x) & set(y))
        assert near_duplicates.probability_jaccard(a, b) == pytest.approx(slow)


def test_near_duplicates_are_grouped_and_others_left_alone(spark):
    base = [prose(seed, 200).split() for seed in range(20)]
    copies = [" ".join([*x[:100], "changed", *x[101:]]) for x in base[:5]]
    texts = [" ".join(x) for x in base] + copies + [" ".join(base[0])] * 30 + [None, None, ""]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    expected = [*range(20), *range(5), *[0] * 30, 55, 56, 57]
    assert [found[i].group_id for i in range(len(texts))] == expected
    assert sum(r.keep for r in found.values()) == 23
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_similar_texts_keep_a_rare_shingle_in_common():
    rng, counts = np.random.default_rng(2), np.zeros(1 << near_duplicates.COUNT_BITS, np.int64)
    close = 0
    for _ in range(400):
        a = words.mix(rng.integers(0, 40, 40))
        b = np.concatenate([a[:rng.integers(30, 41)], words.mix(rng.integers(0, 40, rng.integers(0, 6)))])
        (x, p), (y, q) = (near_duplicates.rarest_shingles(v, counts, 0.8) for v in (a, b))
        odds = [p[x == key][0] + q[y == key][0] for key in np.intersect1d(x, y)]
        if near_duplicates.probability_jaccard(a, b) >= 0.8:
            close += 1
            assert min(odds) <= 0.25 + 1e-9
    assert close > 50


def test_near_duplicates_within_a_crowd_that_shares_a_passage(spark):
    passage = prose(100, 150)
    crowd = [f"{passage} {prose(seed, 45)}" for seed in range(60)]
    texts = crowd + [x.replace(x.split()[170], "changed") for x in crowd[20:40]]
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in range(80)] == [*range(60), *range(20, 40)]


def test_texts_just_below_the_limit_are_not_compared_with_a_whole_group(spark, monkeypatch):
    def edited(seed: int, changes: int) -> str:
        found = passage.copy()
        for place in np.random.default_rng(seed).choice(40, changes, replace=False):
            found[5 * place + 2] = f"edit{seed}x{place}"
        return " ".join(found)

    # Made up: 50 close copies of one text, and 30 texts that are 0.7 to 0.8 like them; some are repeated as a whole.
    passage = prose(300, 200).split()
    texts = [edited(seed, 1) for seed in range(50)] + [edited(seed, 5 + seed % 2) for seed in range(50, 80)]
    texts += [f"{text} {text}" for text in texts[45:55]]
    hashes, stops = words.shingle_hashes(pa.array(texts))
    sets, expected = np.split(hashes, stops[:-1]), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_duplicates.probability_jaccard(sets[a], sets[b]) >= 0.8:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    paired, pairs = near_duplicates._paired, []
    monkeypatch.setattr(near_duplicates, "_paired", lambda *a: pairs.append(paired(*a)) or pairs[-1])
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected and len(set(expected)) > 20
    assert sum(x.count() for x in pairs) < 4 * len(texts)


def test_near_duplicates_hand_few_rows_at_once_to_workers(spark, monkeypatch):
    name, labelled, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", near_duplicates._labelled, []
    before = spark.conf.get(name)
    monkeypatch.setattr(near_duplicates, "_labelled", lambda *a: seen.append(int(spark.conf.get(name))) or labelled(*a))
    assert near_duplicates.near_duplicates(documents(spark, ["one text", "another"])).count() == 2
    assert seen == [near_duplicates.BATCH_ROWS] and spark.conf.get(name) == before


def test_near_duplicates_are_dropped_by_row(spark):
    a, b, c, d = (prose(seed, 100) for seed in range(200, 204))
    rows = [(1, a), (5, a), (5, b), (5, b), (None, a), (None, c), (None, c), (None, None), (6, d), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(1, a), (5, b), (None, c), (None, None), (6, d), (6, None)], key=str)
    plain = docs.where("doc_id = 1 OR text = '%s'" % d).unionByName(spark.createDataFrame([(9, a)], docs.schema))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, plain, "").collect()) == [1, 6]


def test_token_store_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "store")
    texts = [*odd_texts(), "It's 3.5, OK... <|endoftext|> x\x1cy é,", "a.b,c,, ,. .5,"]
    token_store.write_token_store(documents(spark, texts), path, file)
    found = token_store.read_token_store(spark, path).orderBy("doc_id").collect()
    start = 0
    for text, row in zip(texts, found, strict=True):
        ids = [*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert token_store.read_token_store(spark, path, 5).collect() == [found[5]]


def test_ids_equal_those_of_whole_texts_in_many_alphabets():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, rng = Tokenizer.from_file(file), random.Random(4)
    letters = "aZ éÉ İI ıß ŉ ǰ Ωά жЙ אב عَ ไทย 中 한 \u0307\u0301 5½Ⅷ .,'-! 😀"
    texts = ["NAZLİ, geldi", "İ.", "İ,İ", *("".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(5000))]
    with open(file, encoding="utf-8") as definition:
        found = token_store.WordTokenizer(definition.read()).encode(pa.array(texts))
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_each_word_of_a_column_is_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as definition:
        words = token_store.WordTokenizer(definition.read())
    given, encode = [], words._encode
    words._encode = lambda texts: given.extend(texts) or encode(texts)
    assert len(list(words.encode(pa.array(["Alpha beta, (beta) gamma.", "alpha, ALPHA beta. Gamma"] * 50)))) == 100
    assert sorted(" ".join(given).split()) == ["(beta)", ",", ".", "alpha", "beta", "gamma"]


def test_languages_are_predicted_in_batches_of_bounded_size(spark, monkeypatch):
    @F.arrow_udf("string")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([str(texts.nbytes)] * len(texts))

    monkeypatch.setattr(corpus_pipeline, "language", lambda text, model: F.struct(batch_bytes(text).alias("lang")))
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"), F.lit("en").alias("lang"))
    found = corpus_pipeline.identify_language(spark, docs, "").select("lang").distinct().collect()
    assert len(found) > 1 and max(int(row.lang) for row in found) < 20 << 20


def python_steps(df):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return re.findall(r"ArrowEvalPython|MapInArrow|MapInPandas", plan.getvalue())


def test_each_document_goes_through_one_python_worker_per_stage(spark, tmp_path):
    docs = documents(spark, [prose(i, 40) for i in range(100)])
    assert python_steps(corpus_pipeline.identify_language(spark, docs, "")) == ["ArrowEvalPython"]
    spark.createDataFrame([("q", prose(8, 20))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert python_steps(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == ["MapInArrow"]


def test_words_in_several_passages_are_hit_once(spark):
    hits = [[(5, 9), (0, 3), (2, 6)], [(4, 4), (4, 4), (0, 1)], []]
    rows = [([(f"q{i}", a, b, 0, 0) for i, (a, b) in enumerate(own)],) for own in hits] + [(None,)]
    found = spark.createDataFrame(rows, f"hits {decontamination.HITS}").select(decontamination.covered_words("hits")).collect()
    assert [row[0] for row in found] == [10, 3, 0, None]


def test_contaminated_rows_go_whatever_their_ids(spark, tmp_path):
    question = prose(8, 20)
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, question, "en", "a", 1), (1, question, "en", "a", 1), (1, prose(9, 30), "en", "a", 1), (None, prose(7, 30), None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[2:], key=str)


def test_dictionary_sample_is_bounded_without_ids(spark, tmp_path, monkeypatch):
    samples, train = [], token_store.train_dictionary
    monkeypatch.setattr(token_store, "train_dictionary", lambda x: samples.append(len(x)) or train(x))
    rows = [(None, f"{WORDS[i % 16]} {i}") for i in range(4000)] + [(7, "copied")] * 4000
    token_store.write_token_store(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "store"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert 300 < samples[0] < 700


def test_archives_round_trip_with_segments(spark, tmp_path):
    pages = [(1, "http://a", "é" * 900), (2, None, "WARC/1.1\r\n\r\n"), (3, "x", None), (4, "y", "é" * 900), (5, "z", "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"),
                        segment_bytes=100)
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("response", None), 4: ("revisit", 1), 5: ("revisit", 3)}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].digest) == (len(data), warc.digest(data))
        assert found[page].payload in (data, None)


def test_archived_pages_of_common_size_are_put_together_from_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, name: str(tmp_path / name))
    pages = [(i, f"http://{i}", prose(i, 100 * (i + 1))) for i in range(8)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.payload_bytes, r.payload_digest) for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {i: (len(html), warc.digest(html.encode())) for i, _, html in pages}
    records = warc.read_records(spark, str(tmp_path / "archives"))
    assert records.where("segment > 1").select("origin_id").distinct().count() >= 5


def test_only_lines_of_many_sites_are_removed(spark):
    texts = [f"Shared  line\nown {i}\n\n{'nearly shared' if i < 9 else 'x'}" for i in range(12)] + [None, ""]
    found = {r.doc_id: r for r in boilerplate.remove_boilerplate(documents(spark, texts, lambda i: f"site{i}")).collect()}
    assert [found[i].text for i in range(12)] == [x.split("\n", 1)[1] for x in texts[:12]]
    assert found[12].text is None and found[13].text == "" and found[0].n_removed == 1


def legal(roles):
    roles = roles[1:] if roles[:1] == ["system"] else roles
    return len(roles) % 2 == 0 and all(r == ("user", "assistant")[i % 2] for i, r in enumerate(roles))


def test_role_repair_is_legal_and_loses_no_text(spark):
    kinds = ["system", "user", "assistant", "tool", None]
    rows = [(n, turn, role, f"<{turn}>") for n, roles in enumerate(itertools.product(kinds, repeat=3)) for turn, role in enumerate(roles)]
    rows += [(1000, turn, random.Random(turn).choice(kinds), f"<{turn}>") for turn in range(50)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert all(legal(r.roles) for r in whole.values())
    assert re.findall(r"<\d+>", whole[1000].rendered) == [f"<{i}>" for i in range(50)]
    clean = turns.where("conv_id = 37")  # user, assistant, ... as generated above
    assert chat.format_conversations(clean).first().cost >= 0
    parts = chat.format_conversations(turns.where("conv_id = 1000"), block_turns=8).orderBy("part").collect()
    assert len(parts) == 7 and legal([role for p in parts for role in p.roles])
    assert re.findall(r"<\d+>", "".join(p.rendered for p in parts)) == [f"<{i}>" for i in range(50)]


def test_blocks_of_a_conversation_are_repaired_like_the_whole(spark):
    # Made-up conversations; the first has two user turns in a row across a border of blocks of three.
    talks = [["user", "assistant", "user", "user", "assistant"], ["user"] * 9 + ["assistant"]]
    talks += [random.Random(n).choices(["system", "user", "assistant", None], k=4 + n) for n in range(40)]
    rows = [(n, turn, role, f"<{turn}>" if turn % 5 else None) for n, roles in enumerate(talks) for turn, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {r.conv_id: (r.cost, r.roles, r.rendered) for r in chat.format_conversations(turns).collect()}
    assert whole[0][0] == 1 and whole[1][0] == 8
    for size in (1, 3):
        found = {n: (0, [], "") for n in whole}
        for r in chat.format_conversations(turns, block_turns=size).orderBy("conv_id", "part").collect():
            cost, roles, rendered = found[r.conv_id]
            found[r.conv_id] = (cost + r.cost, roles + r.roles, rendered + r.rendered)
        assert found == whole


def test_languages_are_told_apart_on_held_out_documents(spark):
    alphabets = {"xx": "abcde", "yy": "fghij", "zz": "klmno"}
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices(alphabets[lang], k=4)) for _ in range(8)), lang, "s", 1)
            for i, lang in enumerate(list(alphabets) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "xx", "s", 0), (901, "12 ?", None, "s", 4)], DOCS)
    found = {r.doc_id: r for r in language_id.predict_languages(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _, _ in rows if found[i].held_out)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert found[0].held_out == (zlib.crc32(b"0") % 4 == 2)


def test_contamination_matches_brute_force(spark):
    items = [prose(7, 30), "Short Item", None, "!!", prose(8, 13)]
    texts = [f"{prose(9, 20)} {items[0].upper()} end", "a short, ITEM b", None, items[4][:-1], prose(7, 20), "short item " * 20]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    found = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), bench).collect()}
    for i, text in enumerate(texts):
        own, hit = split(text), set()
        for item in map(split, items):
            for at in range(max(1, len(item) - 12) if item else 0):
                window = item[at:at + 13]
                for k in range(len(own) - len(window) + 1):
                    if own[k:k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
        assert (found[i].n_words, found[i].n_hit) == (len(own), len(hit))
    assert texts[1][found[1].hits[0].start:found[1].hits[0].end] == "short, ITEM"


def test_mix_meets_capped_targets_and_repeats_itself(spark):
    texts = [prose(i, 5 + i % 17) for i in range(600)] + [None]
    docs = documents(spark, texts, lambda i: None if i < 30 else "ab"[i % 2])
    rows = mixing.mixture(docs).collect()
    assert sorted(rows) == sorted(mixing.mixture(docs).collect())
    total, sources = sum(r["size"] for r in rows), {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        sources.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(t for _, t in sources) == pytest.approx(total)
    assert all(abs(sum(taken) - target) <= 10 and target <= 3 * size for (size, target), taken in sources.items())
    assert mixing.mix(docs).columns == docs.columns


def test_segments_match_the_maximal_segments_by_definition():
    def slow(scores, low, high):
        if low >= high or max(scores[low:high]) <= 0:
            return []
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(low, high) for j in range(i + 1, high + 1)))
        return [*slow(scores, low, best[2]), (best[2], best[3] - 1), *slow(scores, best[3], high)]

    rng = random.Random(5)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, rng.uniform(0.1, 3)]) for _ in range(14)]
        found = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], -1.0)
        assert [(a, b) for a, b, _ in found] == slow(scores, 0, len(scores))


def test_toxic_documents_are_found_on_held_out_rows(spark):
    toxic = {i: i % 5 == 0 for i in range(400)}
    texts = [re.sub(r"\d+", "", prose(i, 60)) + (" grumblefoo snarlbar" if toxic[i] else "") for i in toxic] + [None, ""]
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in toxic.items()], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in toxicity.judge_toxicity(documents(spark, texts), labels).collect()}
    assert all(found[i].predicted == toxic[i] for i in toxic if found[i].held_out)
    assert found[400].predicted == found[401].predicted == 0
