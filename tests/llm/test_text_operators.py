"""The operators against brute-force versions, exact round trips and held-out texts, on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    fingerprint,
    language,
    language_model,
    near_duplicates,
    packing,
    secret_scan,
    token_files,
    url_filter,
    vector_search,
)
from skyledger.llm.tokens import TextEncoder, read_text, tokenizer_file

WORDS = {
    "en": "the and of to that with for this from have which their would there about people water little".split(),
    "de": "der und die nicht ein das mit sich auf für werden auch über nach schon wieder zwischen müssen".split(),
}
ODD = ["", " ", "a", "  a  b ", "x\n\ny", "don't  STOP\t \tnow", "é½ 12³ 漢字", "<|endoftext|>", "a b  c", "\u0000 z"]


def made_up(seed: int, n: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of all sorts: null, odd, one very long, exact and near copies, a repeated row, and columns
    whose names the operators use themselves."""
    texts = [None, *ODD, made_up(1, 20_000), *(made_up(i, 60) for i in range(10, 20)), made_up(10, 60), made_up(11, 60) + " extra"]
    rows = [(i, t, "x", 1.0, i) for i, t in enumerate(texts)] + [(None, made_up(12, 60), "x", 1.0, 0), (12, texts[12], "x", 1.0, 12)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, score double, part long").repartition(5)


def empty(docs):
    return docs.where("doc_id < -1")


def test_text_encoder_equals_the_library():
    encoder = TextEncoder(read_text(tokenizer_file()))
    pick = random.Random(5)
    texts = ODD + ["".join(pick.choice("ab'  s\n\t1é½.! 漢 ") for _ in range(pick.randint(0, 25))) for _ in range(3000)]
    raw = [t.encode() for t in texts]
    offsets = np.r_[0, np.cumsum([len(r) for r in raw])]
    ids, bounds = encoder.encode_block(np.frombuffer(b"".join(raw), np.uint8), offsets)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == encoder.plain(text), repr(text)


def test_token_files_round_trip(docs, scratch):
    encoder = TextEncoder(read_text(tokenizer_file()))
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_file())
    found = token_files.read_token_files(docs.sparkSession, f"{scratch}/ids", with_ids=True).orderBy("start").collect()
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    assert len(found) == len(rows)
    for row, got in zip(rows, found, strict=True):
        ids = np.array([*encoder.plain(row.text or ""), 0], "<u4")
        assert (got.doc_id, got.start, got.n_tokens) == (row.doc_id, start, len(ids))
        assert bytes(got.ids) == ids.tobytes() and got.ids_crc32 == zlib.crc32(ids.tobytes())
        start += len(ids)
    token_files.write_token_files(empty(docs), f"{scratch}/none", tokenizer_file())
    assert token_files.read_token_files(docs.sparkSession, f"{scratch}/none").count() == 0


def test_blocks_decode_from_checkpoints_and_notice_damage():
    ids = np.random.default_rng(1).zipf(1.3, 200_000).clip(0, 50_000).astype(np.uint32)
    symbols, shares = token_files.frequency_table(ids)
    block = token_files.encode_block(ids, symbols, shares)
    decoder = token_files.BlockDecoder(symbols, shares)
    assert (decoder.decode(block) == ids).all()
    step = token_files.CHECKPOINT_STEPS * token_files.LANES
    assert (decoder.decode(block, 1, 1) == ids[step : 2 * step]).all()
    assert (decoder.decode(block, 2) == ids[2 * step :]).all()
    damaged = block | {"words": block["words"][:40] + b"\1\2\3\4" + block["words"][44:]}
    with pytest.raises((ValueError, IndexError)):
        decoder.decode(damaged)


def test_bpe_equals_tiktoken_and_decodes(docs):
    tiktoken = pytest.importorskip("tiktoken")
    from skyledger.llm.tokens import SPLIT_PATTERN

    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = sorted(((r.doc_id or -1), r.text or "") for r in docs.collect())
    # With few words merged ahead, most are merged inside their documents.
    for frequent in (5, 100_000):
        coded = bpe.decode(bpe.encode(docs, ranks, frequent=frequent), ranks).collect()
        assert sorted(((r.doc_id or -1), bytes(r.bytes).decode()) for r in coded) == texts
        assert all(r.ids == own.encode_ordinary(bytes(r.bytes).decode()) for r in coded)
    pairs = bpe.encode(docs, ranks, each=lambda ids, raw: (len(ids), raw), fields="n long, raw binary").collect()
    assert sorted(((r.doc_id or -1), r.raw.decode()) for r in pairs) == texts
    assert all(r.n == len(own.encode_ordinary(r.raw.decode())) for r in pairs)
    assert bpe.encode(empty(docs), ranks).count() == 0


def test_one_look_finds_a_pair():
    pick = random.Random(4)
    pairs = {pick.randrange(1 << 32): i for i in range(5000)}
    size, shifts, places = bpe.pair_table(pairs)
    assert {pair: places[pair % size + shifts[pair % len(shifts)]] for pair in pairs} == pairs
    assert len(places) < 3 * len(pairs) and sum(p is not None for p in places) == len(pairs)
    assert bpe.pair_table({})[2] == [None]


def test_bpe_with_tokens_that_no_merge_reaches(spark):
    # "xyz" has no part of two bytes among the tokens; "aaa" has two, and equal ranks go to the leftmost.
    ranks = {bytes([b]): b for b in range(256)} | {b"xyz": 256, b"aa": 257, b"aaa": 258}
    texts = {"xyz": [256], "xyzx": [*b"xyzx"], "aaaaa": [257, 258], "baaab": [98, 258, 98]}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frequent in (0, 100):
        found = {r.doc_id: r.ids for r in bpe.encode(rows, ranks, frequent=frequent).collect()}
        assert found == dict(enumerate(texts.values()))


def test_packing_is_gapless_and_near_the_optimum(docs):
    found = packing.pack_documents(docs, tokenizer_file(), capacity=64).collect()
    ends: dict[int, int] = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64 and len(ends) <= sum(ends.values()) / 64 + 4
    pieces = [r for r in found if r.doc_id == 11]
    assert sorted(r.piece for r in pieces) == list(range(len(pieces))) and all(r.length == 64 for r in pieces if r.piece)
    assert packing.pack_documents(empty(docs), tokenizer_file()).count() == 0


def fewest(items: list[int], capacity: int) -> int:
    """The fewest sequences, by trying every way."""
    best = len(items)

    def go(i: int, used: list[int]) -> None:
        nonlocal best
        if len(used) >= best:
            return
        if i == len(items):
            best = len(used)
            return
        for j in {u: j for j, u in enumerate(used) if u + items[i] <= capacity}.values():
            used[j] += items[i]
            go(i + 1, used)
            used[j] -= items[i]
        go(i + 1, [*used, items[i]])

    go(0, [])
    return best


def test_dominance_reduction_keeps_the_optimum():
    pick = random.Random(2)
    for _ in range(400):
        capacity = pick.randint(5, 30)
        items = sorted((pick.randint(1, capacity) for _ in range(pick.randint(0, 8))), reverse=True)
        found = packing.solve({n: items.count(n) for n in items}, capacity)
        if found.fixed == found.sequences:
            assert found.sequences == fewest(items, capacity)
        assert found.sequences <= fewest(items, capacity) + 1


def components(sets: dict[int, set]) -> dict[int, int]:
    name = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if sets[a] and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {i: low if n == high else n for i, n in name.items()}
    return name


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "One two", 3: "one TWO", 4: "one"}
    base = [f"w{pick.randint(0, 999)}" for _ in range(80)]
    for i in range(5, 200):
        words = list(base if i < 150 else [f"v{i}-{j}" for j in range(30)])
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(len(words))] = f"n{pick.randint(0, 99999)}"
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(rows, width=4).collect()}
    assert found == {i: (len(sets[i]), n, n == i) for i, n in components(sets).items()}
    kept = near_duplicates.drop_near_duplicates(rows.withColumn("id", F.lit(1)), width=4)
    assert kept.columns == ["doc_id", "text", "id"]
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r[2]}


def test_near_duplicates_of_odd_rows(docs):
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    assert near_duplicates.near_duplicates(empty(docs)).count() == 0


def test_fingerprints_choose_the_rightmost_minimum():
    for seed in range(30):
        codes = fingerprint.characters("".join(random.Random(seed).choice("ab") for _ in range(seed * 7)))
        grams = fingerprint.gram_hashes(codes, 5)
        chosen = set()
        for i in range(max(1, len(grams) - 7) if len(grams) else 0):
            window = grams[i : i + 8]
            chosen.add(i + max(j for j in range(len(window)) if window[j] == window.min()))
        hashes, places = fingerprint.winnow(codes, 5, 8)
        assert places.tolist() == sorted(chosen) and hashes.tolist() == grams[sorted(chosen)].tolist()


def test_texts_with_a_common_passage_share_a_fingerprint():
    passage = made_up(4, 40)[: fingerprint.GRAM + fingerprint.WINDOW - 1]
    one = fingerprint.winnow(fingerprint.characters(made_up(5, 90) + "#" + passage))[0]
    two = fingerprint.winnow(fingerprint.characters(passage + "!" + made_up(6, 90, "de")))[0]
    assert set(one.tolist()) & set(two.tolist())


def test_every_text_meets_its_successor(docs):
    found = {(r.doc_id, r.n_chars): r for r in fingerprint.compare_with_next(docs).collect()}
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    import hashlib

    for row, after in zip(rows, [*rows[1:], rows[0]], strict=True):
        text, half = row.text or "", len(row.text or "") // 2
        edited = text[: len(text) - half] + (after.text or "")[:half]
        got = found[row.doc_id, len(text)]
        if row.doc_id != 12:  # one id for two equal rows: either may come first
            assert got.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprint.compare_with_next(empty(docs)).count() == 0


def test_language_of_held_out_texts(spark, docs):
    rows = [(i, made_up(i, 3 + i % 40, lang), lang) for i in range(300) for lang in WORDS]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, made_up(1000 + i, 20, lang), lang) for i in range(50) for lang in WORDS] + [(-1, None, "und"), (-2, "12 !", "und"), (-3, "", "und")]
    found = language.identify_language(spark.createDataFrame(new, "doc_id long, text string, lang string"), model, keep=("lang",)).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert sum(r.rejected for r in found) == 3
    foreign = spark.createDataFrame([(1, "漢字 仮名 交じり文 漢字 仮名")], "doc_id long, text string")
    assert language.drop_rejected(foreign, model).count() == 0
    assert language.drop_rejected(docs, model).columns == docs.columns
    none = language.train_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify_language(docs, none).collect()} == {"und"}


@pytest.mark.parametrize("unlearned", sorted(WORDS))
def test_texts_in_a_language_that_was_not_learned_are_rejected(spark, unlearned):
    rows = [(i, made_up(i, 3 + i % 40, lang), lang) for i in range(300) for lang in WORDS if lang != unlearned]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(made_up(1000 + i, n, lang), lang) for i in range(50) for lang in WORDS for n in (20, 2000)]
    found = language.identify_language(spark.createDataFrame(new, "text string, lang string"), model, keep=("lang",)).collect()
    assert {r.lang for r in found if r.rejected} == {unlearned}
    assert sum(r.rejected for r in found) >= 95


def test_language_model_beats_word_counts(spark):
    rows = [(i, made_up(i, 60, lang) if i else None) for i, lang in enumerate(["en", "de"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_documents(docs, F.col("doc_id") % 5 == 1).collect()
    assert len(found) == 300 and all(r.n_tokens == (61 if r.doc_id else 1) for r in found)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_documents(docs.where("doc_id < 0"), F.lit(False)).count() == 0


def test_less_frequent_words_follow_the_context(spark):
    # Words of two ranges of frequency, all beyond the most frequent, each range after a word of its own.
    pick = random.Random(2)
    common = " ".join(f"c{i}" for i in range(1100) for _ in range(40))
    pairs = [f"left m{i}" for i in range(300) for _ in range(12)] + [f"right r{i}" for i in range(3000)]
    pick.shuffle(pairs)
    docs = spark.createDataFrame([(0, common), *((i + 1, " ".join(pairs[i::20])) for i in range(20))], "doc_id long, text string")
    _, vocabulary = language_model.build_vocabulary(docs, F.lit(True))
    assert vocabulary.size > language_model.CLASSES + 8 and vocabulary.others == (0, 0)
    model = language_model.train_model(docs, vocabulary, passes=4)

    def classes(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return language_model._classes(language_model.tokens(data, np.array([0, len(data)]))[0], vocabulary)[0]

    left, right, often, seldom = (int(classes(w)[0]) for w in ("left", "right", "m7", "r7"))
    assert often != seldom
    context = np.array([left, right]) + seldom * vocabulary.size
    chance = [model.log_probability(context, np.full(2, c)) for c in (often, seldom)]
    assert chance[0][0] - chance[0][1] > chance[1][0] - chance[1][1] + 0.5
    # All words together have probability one after any context.
    every = model.log_probability(np.full(len(vocabulary.words), context[0]), vocabulary.classes) + vocabulary.inner() * np.log(10)
    unused = np.setdiff1d(np.arange(vocabulary.size), vocabulary.classes)
    rest = np.exp(model.log_probability(np.full(len(unused), context[0]), unused)).sum()
    assert abs(np.exp(every).sum() + rest - 1) < 1e-3


def test_model_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    shape = (language_model.CLASSES, language_model.SIZE)
    model = language_model.Model(*(rng.normal(0, 0.3, shape).astype(np.float32) for _ in range(3)), np.zeros(shape[0], np.float32))
    every = np.arange(shape[0])
    assert abs(np.exp(model.log_probability(np.full(shape[0], 4321), every)).sum() - 1) < 1e-3


def test_top_k_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    odd = [(400, None), (401, [1.0] * 7 + [None]), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (None, [9.0] * 8)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors}
    want = [
        (q, rank + 1, i, -s) for q in whole if q % 50 == 0
        for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])
    ]
    found = vector_search.top_k(rows, F.col("vec_id") % 50 == 0, group_bytes=200)
    assert sorted(tuple(r) for r in found.collect()) == want
    few = vector_search.top_k(rows.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert vector_search.top_k(rows.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_url_rules_by_longest_fit(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block")]
    urls = {
        "https://x.net/": "block", "https://x.net": "allow", "HTTP://WWW.Example.NET/en/1?q#f": "allow",
        "http://a.example.net/en/xy": "block", "http://net.org/": "allow", "x.net/": "allow", None: "allow",
        "http://b.net/?u=://example.net/en/": "block", "http://notexample.net/en/": "block", "": "allow",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls])], "page_id long, url string, host string")
    found = url_filter.match_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert [r.verdict for r in found.orderBy("page_id").collect()] == [*urls.values(), *urls.values()]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    none = url_filter.match_rules(pages, spark.createDataFrame([], "host string, path string, verdict string"), default="block")
    assert {r.verdict for r in none.collect()} == {"block"}


def test_secrets_behind_layers(spark):
    # All keys and passwords here are made up for the test.
    secret = 'password = "hunter22hunter"'
    once = base64.b64encode(secret.encode()).decode()
    packed = base64.b64encode(gzip.compress(f"note {secret} end".encode())).decode()
    escaped = "".join(f"%{b:02X}" for b in secret.encode())
    layers = {
        secret: 0, f"see {once} there": 1, f"see {base64.b64encode(once.encode()).decode()} there": 1, f"see {packed} there": 1,
        f"see {escaped} there": 1, "see " + "".join(f"\\u{ord(c):04x}" for c in secret) + " there": 1, "nothing at all": 0,
    }
    for text, hidden in layers.items():
        plain, found = secret_scan.find_secrets(text)
        assert len(found) == hidden, text
        assert all(text[a:b].strip() and 4 <= a and text[b:].endswith(" there") for _, a, b in found)
        if plain or found:
            assert "hunter" not in secret_scan.redacted(text) and "[SECRET]" in secret_scan.redacted(text)
    assert secret_scan.find_plain("token=abc AKIA" + "B" * 16 + " " + "0f" * 12) == [("access", 10, 30), ("hex", 31, 55)]


def test_every_copy_of_an_encoded_secret():
    # The password is made up for the test.
    secret = b'password = "hunter22hunter"'
    for coded in (base64.b64encode(secret).decode(), base64.b64encode(gzip.compress(secret)).decode()):
        text = f"one {coded} two {coded} three"
        assert len(secret_scan.find_secrets(text)[1]) == 2
        assert coded[:20] not in secret_scan.redacted(text)


def test_secrets_in_encoded_texts_of_all_sorts():
    # The password is made up for the test.
    secret = 'password = "hunter22hunter"'
    raw = [
        f"\ufeff{secret}".encode(), f"\x1b[31m{secret}\x1b[0m".encode(), f"a\u200db {secret}".encode(), f"\0{secret}\0".encode(),
        f"clé {secret}".encode("latin-1"), f"é {secret}".encode("utf-16"), f"é {secret}".encode("utf-16-be"),
        gzip.compress(secret.encode("utf-16")),
    ]
    for data in raw:
        text = f"see {base64.b64encode(data).decode()} there"
        assert [kind for kind, _, _ in secret_scan.find_secrets(text)[1]] == ["assign"], data
        assert "[SECRET]" in secret_scan.redacted(text)


def test_secrets_in_wrapped_base64_and_behind_paths():
    # The password is made up for the test.
    secret = 'password = "hunter22hunter"'
    noise = " ".join(f"{i * 7919 % 10007}" for i in range(60))
    for shift in range(60):
        data = f"{noise[:shift]} {secret} {noise}".encode()
        for raw in (data, gzip.compress(data), zlib.compress(noise.encode() + data)):
            for coded in (base64.encodebytes(raw).decode(), base64.encodebytes(raw).decode().replace("\n", "\r\n  ").rstrip()):
                text = f"see\n{coded} there"
                assert len(secret_scan.find_secrets(text)[1]) == 1, (shift, text)
    for path in ("host.com/cfg/", "host.com/a/", "host.com/ab-", "x_"):
        for raw in (secret.encode(), zlib.compress(secret.encode())):
            coded = base64.urlsafe_b64encode(raw).decode()
            (_, a, b), = secret_scan.find_secrets(f"{path}{coded} there")[1]
            assert len(path) <= a < b <= len(path + coded)
    # A word on the next line is not taken for the last line of an encoded text.
    coded = base64.b64encode(b"password=hunter22hunte").decode().rstrip("=")
    full = base64.b64encode(b"password=hunter22hunt22x").decode()
    for word in ("and", "then", "No", "a"):
        assert secret_scan.redacted(f"see {full}\n{word} more") == f"see [SECRET]\n{word} more"
        assert secret_scan.redacted(f"see {coded}==\n{word} more") == f"see [SECRET]\n{word} more"


def test_secrets_in_joined_and_escaped_compressed_data():
    # The password is made up for the test.
    secret = b'password = "hunter22hunter"'
    members = gzip.compress(b"first") + gzip.compress(secret[:15]) + gzip.compress(secret[15:])
    for raw in (members, gzip.compress(secret), zlib.compress(secret), zlib.compress(secret * 3 + b"+ \n'"), secret.decode().encode("utf-16")):
        for coded in (base64.b64encode(raw).decode(), quote(raw), quote_plus(raw), "".join(f"\\x{b:02x}" for b in raw), repr(raw)[2:-1]):
            found = secret_scan.find_secrets(f"see {coded} there")[1]
            assert found and all(4 <= a < b <= 4 + len(coded) for _, a, b in found), coded


def test_redaction_keeps_rows_and_columns(docs):
    rows = docs.withColumn("n_chars", F.length("text")).withColumn(
        "text", F.when(F.col("doc_id") == 15, "api_key: made-up-value!").otherwise(F.col("text"))
    )
    clean = secret_scan.redact(rows)
    assert clean.columns == rows.columns and clean.count() == rows.count()
    changed = clean.where("doc_id = 15").first()
    assert changed.text == "[SECRET]!" and changed.n_chars == 9
    assert clean.where("doc_id <=> null or doc_id != 15").exceptAll(rows).count() == 0
    assert secret_scan.scan(empty(docs)).count() == 0
