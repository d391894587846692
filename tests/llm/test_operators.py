"""Operators for training data against brute force, round trips and held-out accuracy, on rows made up here."""

import hashlib
import os
import random
import re
import unicodedata

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from indicator_lake.llm import (
    byte_pairs,
    exact_copies,
    language,
    mixture,
    neighbours,
    passages,
    shards,
    similar_sets,
    surrogates,
    toxicity,
)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, row string, _id int"


def words_of(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, exact copies, near copies and shared passages; other columns have names the operators use themselves."""
    rng = random.Random(4)
    texts = [None, "", "   ", "one", "a b c", "a b c", "a\tb\x0bc", "x " * 70, "é" * 50, None, words_of(rng, 9000)]
    passage = words_of(rng, 30)
    for k in range(12):
        base = words_of(rng, rng.choice([25, 60, 200])).split()
        texts += [" ".join(base)] * rng.choice([1, 2, 5])
        for _ in range(4):
            near = list(base)
            near[rng.randrange(len(near))] = "edited"
            texts.append(" ".join(near))
        texts.append(f"{words_of(rng, 10)} {passage} {words_of(rng, 10)}")
    order = rng.sample(range(1000), len(texts))
    rows = [(i, t, "en", random.Random(i).choice(["b", "a", None, "ä"]), "clash", 7) for i, t in zip(order, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def texts_by_id(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def empty(docs):
    return docs.where("false")


def test_codec_equals_the_reference_tokenizer(monkeypatch):
    codec = byte_pairs.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    monkeypatch.setattr(byte_pairs, "LEAF_CHARS", 5)  # joins everywhere
    rng = random.Random(2)
    for alphabet in ("ab", "aAb '", "é日本語 ä", "a0 1", "\n\t a", "'sret ", "=- x", "😀ß1"):
        for n in (0, 1, 7, 40, 300):
            text = "".join(rng.choice(alphabet) for _ in range(n))
            ids = codec.encode(text)
            assert ids.tolist() == codec.part.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()
    assert isinstance(codec.part, tiktoken.Encoding)


def test_every_row_is_encoded_and_decoded(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = texts_by_id(docs)
    codec = byte_pairs.Codec(ranks)
    apart = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    for r in [*apart, *byte_pairs.recode_texts(docs, ranks).collect()]:
        text = texts[r["doc_id"]] or ""
        assert (np.frombuffer(r["token_ids"], "<u4").tolist(), bytes(r["decoded"])) == (codec.part.encode_ordinary(text), text.encode())
    rows = byte_pairs.token_digests(docs, ranks).collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
    assert byte_pairs.token_digests(empty(docs), ranks).count() == 0


def test_exact_copies(docs):
    texts = {i: t or "" for i, t in texts_by_id(docs).items()}
    for r in exact_copies.copy_groups(docs).collect():
        same = [i for i, t in texts.items() if t == texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(texts.values()))
    assert exact_copies.copy_groups(empty(docs)).count() == 0


def shingles(text, n):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_similar_documents(docs, words, percent):
    sets = {i: shingles(t, words) for i, t in texts_by_id(docs).items()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and (both := len(sets[a] & sets[b])) and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = similar_sets.similar_documents(docs, words=words, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts_by_id(docs).items()):
        words = re.findall(WORD, text or "")
        stays = [True] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                stays[s:s + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(words), stays.count(False), " ".join(w for w, k in zip(words, stays) if k).encode())
    got = passages.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in got} == expected
    assert passages.remove_repeats(empty(docs)).count() == 0


def test_repeated_rows_keep_their_text(spark):
    text = words_of(random.Random(7), 50)
    for parts in (1, 3):  # the same rows in one task, and in several
        rows = spark.createDataFrame([(5, text), (5, text), (9, text)], "doc_id long, text string").repartition(parts)
        assert sorted((r["doc_id"], r["n_removed"]) for r in passages.remove_repeats(rows).collect()) == [(5, 0), (5, 0), (9, 50)]
    rows = spark.createDataFrame([(5, "a"), (5, "b"), (9, "a"), (7, "c"), (7, "c"), (None, "d"), (None, "d"), (None, "a")], "doc_id long, text string")
    assert {tuple(r) for r in exact_copies.drop_copies(rows).collect()} == {(5, "b"), (9, "a"), (7, "c"), (None, "d")}
    assert exact_copies.drop_copies(rows).count() == 4


def test_mixture_meets_its_targets(docs):
    rows = mixture.take(docs, mixture.word_count(docs["text"])).select("row.*", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count()
    by_source = {}
    for r in rows:
        assert r["size"] == len(re.findall(WORD, r["text"] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        by_source.setdefault((r["source"], r["source_size"], r["target"]), []).append(r["taken"])
    assert all(abs(sum(taken) - target) <= 1 for (_, _, target), taken in by_source.items())
    assert abs(sum(t for _, _, t in by_source) - sum(r["size"] for r in rows)) < 1e-6
    assert mixture.mixed(docs).columns == docs.columns
    assert mixture.mixed(empty(docs)).count() == 0


def test_shards_are_even_and_few_slots_move(spark, docs):
    size = docs.selectExpr("doc_id", "coalesce(octet_length(text), 0) + 1 as size")
    held = shards.slot_bytes(size, "doc_id", size["size"])
    placed = shards.plan_map(held, 4)
    rows = shards.place(docs, "doc_id", shards.map_table(spark, placed, held)).collect()
    for shard in range(4):
        own = [r["position"] for r in rows if r["shard"] == shard]
        assert sorted(own) == list(range(len(own)))
    even = {s: 10 for s in range(1000)}
    before = shards.plan_map(even, 4)
    after = shards.edit_map(before, even, 5)
    assert sum(before[s] != after[s] for s in even) == 200 and {after[s] for s in even if before[s] != after[s]} == {4}


def test_surrogates_keep_format_and_identity(spark):
    # Made-up people and credentials.
    rows = [(1, "Mr. John Smith, (822) 555-1197 or +1 822-555-1197, a.b@mail8.example.com"), (2, "Mrs. Smith 10.1.22.255 password=ab12"),
            (3, None), (4, "clean 3.0"), (5, "")]
    got = {r["row"]["id"]: (r["new_text"], r["n_replaced"]) for r in surrogates.replace_entities(spark.createDataFrame(rows, "id int, text string"), "key").collect()}
    assert got[3] == (None, 0) and got[4] == ("clean 3.0", 0) and got[5] == ("", 0)
    m = re.fullmatch(r"Mr\. [A-Z][a-z]{2}o ([A-Z][a-z]{4}), \((\d{3})\) (\d{3}-\d{4}) or \+1 (\d{3})-(\d{3}-\d{4}), [a-z]\.[a-z]@[a-z]{4}\d\.[a-z]{7}\.com", got[1][0])
    assert m and m[2] == m[4] and m[3] == m[5] and m[3] != "555-1197"
    assert got[2][0].startswith(f"Mrs. {m[1]} ") and "ab12" not in got[2][0]


def test_many_entities_of_one_format_stay_distinct(spark):
    rows = spark.range(0, 300).selectExpr("id", "concat('at 10.0.', id div 100, '.', 100 + id % 100) as text")
    new = [r["new_text"] for r in surrogates.replace_entities(rows, "key").collect()]
    assert len(set(new)) == 300 and not set(new) & {r["text"] for r in rows.collect()}


def replaced(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r["new_text"] for r in surrogates.replace_entities(rows, "key").orderBy("row.id").collect()]


def test_phones_cards_and_names_of_many_forms(spark):
    # Made-up numbers and people.
    numbers = ["+33 1 42 68 53 00", "01 42 68 53 00", "+44 20 7946 0958", "020 7946 0958", "2125550123", "(212) 555-0123", "1-212-555-0123",
               "+49 (0)30 1234567", "3782 822463 10005", "378282246310005", "30569309025904", "4222222222222", "6304000000000000000"]
    new = replaced(spark, [f"at {n}, then" for n in numbers])
    for old, text in zip(numbers, new):
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"at {old}, then") and old not in text
    digits = [re.sub(r"\D", "", text) for text in new]
    assert new[0].startswith("at +33 ") and digits[0][2:] == digits[1][1:] and digits[2][2:] == digits[3][1:] and digits[4] == digits[5] == digits[6][1:]
    people = replaced(spark, ["Dr. John Smith met Mr. J. Smith. Later Smith's friend John Smith left; Smithson stayed.", "Mr. John Paul Smith",
                              "Herr Prof. Dr. Ludwig van Beethoven, BEETHOVEN", "version 1.2.3 of 2024-01-02, 01.02.2023 10:30"])
    m = re.fullmatch(r"Dr\. (\w{3}o) (\w{5}) met Mr\. [A-Z]\. (\w{5})\. Later (\w{5})'s friend (\w{3}o) (\w{5}) left; Smithson stayed\.", people[0])
    assert m and {m[2], m[3], m[4], m[6]} == {m[2]} != {"Smith"} and m[1] == m[5]
    assert people[1].endswith(" " + m[2]) and "Paul" not in people[1]
    assert re.fullmatch(r"Herr Prof\. Dr\. \w{5}o van (\w{9}), (\w{9})", people[2]) and "eethoven" not in people[2] and "BEETH" not in people[2]
    assert people[3] == "version 1.2.3 of 2024-01-02, 01.02.2023 10:30"


def test_people_of_one_surname_stay_distinct(spark):
    # Made-up people.
    given = [a + b for a in "AEIOU" for b in "bdlmn"] + [f"T{v}{c}" for v in "aeiou" for c in "mnp"]
    assert len(set(replaced(spark, [f"Mr {name} Smith" for name in given]))) == len(given)


def test_letters_of_every_script_are_replaced(spark):
    # Made-up people and credentials.
    old = {"Herr ": "Müller", "Señor ": "Núñez", "password=": "密码安全", "Password=": "סיסמה", "password:": "पासवर्ड", "Password:": "٣٤٥٦", "": "كلمة@example.com"}
    for (title, secret), text in zip(old.items(), replaced(spark, [a + b for a, b in old.items()])):
        new = text.removeprefix(title)
        assert len(new) == len(secret) and sum(a == b for a, b in zip(secret[:4], new)) < 2
        assert [unicodedata.name(c).split()[0] for c in secret[:2]] == [unicodedata.name(c).split()[0] for c in new[:2]]


def test_full_formats_still_give_distinct_surrogates(spark):
    # Made-up credentials: every password of two digits.
    old = [f"password={n:02}" for n in range(100)]
    new = replaced(spark, old)
    assert len(set(new)) == 100 and not set(new) & set(old)


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "and"], "bb": ["ché", "eau", "que"], "cc": ["sch", "ung", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(parts[name], k=2)) for _ in range(15)), name) for i in range(240) for name in [rng.choice(list(parts))]]
    table = spark.createDataFrame([*rows, (998, None, "aa"), (999, "12 34", None)], "doc_id int, text string, lang string")
    model = language.fit_languages(table, table["doc_id"] % 2 == 0)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(table, model).collect()}
    assert got[998] == got[999] == ("und", 0.0)
    assert np.mean([got[i][0] == name for i, _, name in rows if i % 2]) > 0.97
    assert language.identify(table, language.fit_languages(empty(table), table["doc_id"] == 0)).where("lang_pred != 'und'").count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, words_of(rng, 40) + (" blockhead" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame([*[(i, t) for i, t, _ in rows], (998, None), (999, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2], "doc_id int, toxic int")
    got = {r["row"]["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.7) == bool(y) for i, _, y in rows if i % 2 == 0]) > 0.97
    nothing = toxicity.fit_toxicity(table, empty(labels))
    assert toxicity.score_toxicity(table, nothing).where("toxicity >= 0.7").count() == 0


def test_neighbours_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.integers(-3, 4, 8).astype(float).tolist() for i in range(300)} | {i: [1.0] * 8 for i in range(300, 360)}
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, "id % 20 = 0", k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    usable = {i: np.array(v) for i, v in vectors.items() if any(v)}
    assert got == {q: [(i, -s) for s, i in sorted((-float(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]] for q in usable if q % 20 == 0}
    assert neighbours.nearest(empty(table), "id % 20 = 0").count() == 0


def test_neighbours_in_many_small_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 60)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 2, (30, 12))
    vectors = centres[rng.integers(0, 30, 2500)] + rng.normal(0, 1, (2500, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for r in neighbours.nearest(table, "id % 20 = 0").collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert {q: len(f) for q, f in found.items()} == {q: 20 for q in range(0, 2500, 20)}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(125), np.arange(0, 2500, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[20 * i] & set(b.tolist())) / 20 for i, b in enumerate(best)]) >= 0.9


def test_language_learns_from_allowed_rows_only(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["the and", "que les", "der und"]) for _ in range(9)), rng.choice(["aa", "bb", None])) for i in range(90)]
    other = [(i, t if i % 2 and lang else f"other words {i}", lang) for i, t, lang in rows]
    one, two = (language.fit_languages(t, t["doc_id"] % 2 == 1) for t in (spark.createDataFrame(r, "doc_id int, text string, lang string") for r in (rows, other)))
    assert np.array_equal(one.weights, two.weights) and np.array_equal(one.idf, two.idf) and one.temperature == two.temperature


def test_surrogates_depend_on_the_secret(spark, tmp_path, monkeypatch):
    # Made-up numbers.
    rows = [(i, f"call +1 212-555-{1000 + i}") for i in range(20)]
    spark.createDataFrame(rows, "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    texts = lambda secret=None: {r["text"] for r in surrogates.documents_without_personal_data(spark, str(tmp_path), secret).collect()}
    monkeypatch.setenv("SURROGATE_SECRET", "one")
    assert texts() == texts("one") != texts("two")
    monkeypatch.delenv("SURROGATE_SECRET")
    assert texts() != texts()


def test_texts_are_searched_for_entities_once(spark):
    # Made-up people, numbers and credentials; also texts that only look as if they held some.
    texts = ["Mr. John Smith, then Smith", "a@b", "mail a.b@c-d.org", "see @someone.else", "ab" * 20, "ab" * 21, "Paris and Mr", "1.2.3", None, "", "a@b.c 10.1.22.255", "a@b.c 10.1.22.255"]
    rows = spark.createDataFrame([(i % 7 or None, t) for i, t in enumerate(texts)], "id int, text string")
    new = surrogates.replace_entities(rows, "key")
    assert "regexp_extract_all(text" not in new._jdf.queryExecution().optimizedPlan().toString()
    got = sorted(((r["row"]["text"] or "", r["new_text"], r["n_replaced"]) for r in new.collect()), key=str)
    assert len(got) == len(texts)
    counts = {old: n for old, _, n in got}
    assert counts == {"Mr. John Smith, then Smith": 2, "a@b": 0, "mail a.b@c-d.org": 1, "see @someone.else": 0, "ab" * 20: 1, "ab" * 21: 0, "Paris and Mr": 0, "1.2.3": 0, "": 0,
                      "a@b.c 10.1.22.255": 2}
    assert all(text == old or (not old and text is None) for old, text, n in got if not n)
    assert len({text for old, text, _ in got if old == texts[-1]}) == 1


def test_signs_miss_no_entity(spark):
    # Made-up entities of each kind, after characters that may stand before them.
    entities = ["a@b.c", "é_%@ü.org", "𝒜@b.c", "AKIA" + "A1" * 8, "password=x", "Password:ü", "0f" * 20, "4222222222222", "3782 822463 10005", "+33 1 42 68 53 00", "(212) 555-0123",
                "123-45-6789", "10.1.22.255", "Mr. J. Smith", "Señora Núñez", "Frau van der Berg"]
    rows = spark.createDataFrame([(before + e,) for e in entities for before in ("", " ", "x", "é", "7", "(", "_", "😀", "a@")], "text string")
    signs = [F.col("text").rlike(sign).cast("int") for sign in surrogates.SIGNS]
    found = rows.select("text", F.col("text").rlike(surrogates.ANY).alias("any"), F.greatest(*signs).alias("sign")).collect()
    assert sum(r["any"] for r in found) > 4 * len(entities) and not [r["text"] for r in found if r["any"] and not r["sign"]]
