"""Corpus operators against plain Python versions, on small tables with odd rows."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from amity.llm import likelihood, lines, mixing, near_duplicates, neighbours, packing, passages, personal_data, quality, token_counts
from amity.llm.queries import tokenizer_file
from tests.llm import reference

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row string, position long, task int, gone string"


def prose(seed, n):
    """Made-up words for the tests."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long, shared = prose(1, 400), prose(2, 70)
    words = long.split(" ")
    near = " ".join(words[:200] + ["changed"] + words[201:])
    # Made-up personal data: the card number is a public test number, the addresses are reserved for documentation.
    personal = "Write to ana.b@example.org or call +49 (30) 1234-5678. Card 4111 1111 1111 1111, host 192.0.2.7, 300.1.1.1, IBAN DE89370400440532013000"
    return {
        1: long, 2: near, 3: long, 4: "", 5: None, 6: "one two", 7: "One  two\n", 8: personal, 9: "Ha " * 300,
        10: prose(3, 90) + "\n" + shared + "\n" + prose(4, 40), 11: prose(5, 30) + "\n" + shared, 12: prose(6, 5000),
        13: " \t\n\r ", 14: "naïve café ÜBER 中文 text with   odd  spaces\n\nand <|endoftext|> inside", 15: "x" * 50_000,
        16: "same line of seven words stands here\n" * 3 + prose(7, 30),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "b", "a"][i % 3], None, None, "r", i, 0, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(docs):
    """Repeated rows and a row without an id besides the others."""
    return docs.union(docs.where("doc_id in (1, 4, 10)")).union(docs.where("doc_id = 11").withColumn("doc_id", F.lit(None).cast("long")).select(docs.columns))


def test_near_duplicates_equal_brute_force(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    want = reference.near_duplicate_components(texts)
    assert found == {i: (n, c, c == i) for i, (n, c) in want.items()}
    assert want[2][1] == want[3][1] == 1


def test_near_duplicates_in_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)     # neighbourhoods of several blocks
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: c for i, (_, c) in reference.near_duplicate_components(texts).items()}


def test_neighbours_recall_and_order(spark):
    random_state = np.random.default_rng(1)
    centres = random_state.normal(size=(20, 16))
    vectors = (centres[random_state.integers(0, 20, 600)] + 0.4 * random_state.normal(size=(600, 16))) * random_state.uniform(0.5, 2, (600, 1))
    vectors[300:330] = vectors[0]       # equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] + [1.0] * 15), (1060, [None] + [1.0] * 15), (1080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for i, own in found.items():
        scores = (vectors * vectors[i]).sum(1)
        assert len(own) == 10 and own == sorted(own, key=lambda x: (-x[1], x[0])) and i not in dict(own)
        assert all(score == pytest.approx(scores[j]) for j, score in own)
        best = [j for j in np.lexsort((np.arange(600), -scores)) if j != i][:10]
        hits += len(set(best) & set(dict(own)))
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_personal_data_equals_patterns(docs, texts):
    tricky = ["a@b.c@d.e", "_x@d.e.f", "1.2.3.4.5.6.7.8", "+1+12345678901", "4111-1111-1111-1111 4111 1111 1111 1112", "@" * 50, "0000255.1.1.1"]
    for text in [*texts.values(), *tricky]:
        own = [(s.kind, s.start, s.end) for s in personal_data.find_spans(text)]
        assert [s for s in own if s[0] in reference.BASE] == reference.personal_spans(text)
    found = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    assert [s.kind for s in found[8]] == ["email", "ip", "card", "phone", "iban"]
    assert found[5] == [] and len(found) == len(texts)


def test_accounts_before_other_words_and_context_behind():
    # Made-up personal data: the accounts are published examples.
    spans = lambda text: [(s.kind, text[s.start:s.end]) for s in personal_data.find_spans(text) if s.kind in ("iban", "id_number")]
    assert spans("BE68 5390 0754 7034 BIC ABCDBEBB") == [("iban", "BE68 5390 0754 7034")]
    assert spans("BE68539007547034 2024-01-03") == [("iban", "BE68539007547034")]
    assert spans("BE68 5390 0754 7034 AT61 1904 3002 3457 3201") == [("iban", "BE68 5390 0754 7034"), ("iban", "AT61 1904 3002 3457 3201")]
    assert spans("BE685390075470341234") == []
    assert spans("123-45-6789 (SSN)") == [("id_number", "123-45-6789")]


def test_quality_counts_and_filter(docs, texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in quality.measured(docs).collect():
        assert tuple(r.quality[n] for n in names) == reference.quality_counts(texts[r.row.doc_id])
    kept = quality.filter_documents(docs)
    assert kept.columns == docs.columns
    assert {9, 4, 5, 15}.isdisjoint(r.doc_id for r in kept.collect())
    assert "Python" not in kept._jdf.queryExecution().executedPlan().toString()


def test_packing_round_trip(odd, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = packing.pack_documents(odd, tokenizer_file(), 256).collect()
    assert all(0 < r.length <= 256 and (r.piece == 0 or r.length == 256) for r in pieces)
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in pieces if r.doc_id == i})
        assert sum(p[2] for p in own) == len(ids)
        assert all(zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()) == crc for _, a, n, crc in own)
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in pieces) / 256) + 2


def test_repeated_lines(docs, odd, texts):
    found = {(r.doc.doc_id, r.line): (r["first"].doc.doc_id, r["first"].line, r.kept) for r in lines.repeated_lines(docs).collect()}
    assert found[(11, 1)] == (10, 1, False) and found[(10, 1)] == (10, 1, True)
    assert found[(2, 0)] == (1, 0, False)       # one word of 400 differs
    assert found[(16, 2)] == (16, 0, False)
    cleaned = lines.remove_repeated_lines(odd)
    after = {r.doc_id: r for r in cleaned.collect()}
    assert cleaned.columns == odd.columns
    assert after[16].text.count("seven") == 1 and after[16].n_chars == len(after[16].text)
    assert 3 not in after and after[5].text is None and after[12].text == texts[12]
    assert lines.repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_changed_words(spark):
    pick, words = random.Random(3), prose(8, 3000).split(" ")
    rows = []
    for i in range(400):        # a tenth of the words differ in the second line of each pair
        line = pick.choices(words, k=pick.randint(10, 100))
        other = list(line)
        for k in pick.sample(range(len(line)), len(line) // 10):
            other[k] = pick.choice(words)
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(other))]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("not kept").collect()
    assert all(r.doc.doc_id == r["first"].doc.doc_id + 1 for r in found)
    assert len(found) >= 0.98 * 400


def test_short_lines_repeat_exactly(spark):
    rows = [(1, "Read more\n这是一个很长的中文句子没有空格\n---"), (2, "read more!\n这是一个很长的中文句子没有空格\n---\nRead mode")]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("not kept").collect()
    assert sorted((r.doc.doc_id, r.line) for r in found) == [(2, 0), (2, 1)]


def test_lines_with_a_misspelt_word(spark):
    # The second line is misspelt for the test.
    rows = [(1, "subscribe to our weekly newsletter today"), (2, "subscribe to our weekly newsleter today"), (3, "subscribe to their monthly magazine today")]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("not kept").collect()
    assert [r.doc.doc_id for r in found] == [2]


def test_mix_reaches_targets(spark, odd):
    rows = [(i, prose(i, i % 50), f"s{i % 7 if i % 3 else 0}") for i in range(2000)]
    mixed = mixing.mix_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = mixed.groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                            F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    total = sum(r["size"] for r in taken)
    assert sum(r.target for r in taken) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= 100 and r.most <= 2 for r in taken)
    once, again = (sorted(map(str, mixing.mix_documents(odd).collect())) for _ in range(2))
    assert once == again and mixing.mix_documents(odd).columns == odd.columns


def test_passages_equal_brute_force(docs, odd, texts):
    got = defaultdict(set)
    for r in passages.repeated_passages(docs).collect():
        got[r.doc_id] |= set(range(r.start, r.stop))
    assert {i: got[i] for i in texts} == reference.passages(texts)
    assert {r.doc_id for r in passages.repeated_passages(odd).collect()} == {i for i in got if got[i]}


def test_passages_that_run_into_common_text(spark):
    common = prose(30, 45)
    texts = {i: f"{prose(1000 + i, 30)} {common} {prose(3000 + i, 5)}" for i in range(300)}
    for i in range(40):     # two documents each share 20 words before the common ones
        own = prose(5000 + i, 20)
        texts |= {1000 + i: f"{prose(6000 + i, 9)} {own} {common} {prose(7000 + i, 5)}", 2000 + i: f"{own} {common} {prose(8000 + i, 5)}"}
    got = defaultdict(set)
    for r in passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        got[r.doc_id] |= set(range(r.start, r.stop))
    assert {i: got[i] for i in texts} == reference.passages(texts)


def test_likelihood(docs, texts):
    training = {i: t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1}
    counts = Counter(w for t in training.values() for w in reference.folded_words(t))
    counts["\n"] = len(training)
    tokens, distinct = sum(counts.values()), len(counts)
    for r in likelihood.score_documents(docs, tokenizer_file()).collect():
        own = [*reference.folded_words(texts[r.doc_id]), "\n"]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id not in training, len(own), tokens)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (tokens + 0.5 * (distinct + 1))) for w in own))
        assert r.score < 0


def test_lattice_sums_all_segmentations():
    pieces = {b" ": 0.1, b"a": 0.2, b"b": 0.1, b" a": 0.3, b"ab": 0.2, b" ab": 0.1}
    score = likelihood.Lattice({p: math.log10(v) for p, v in pieces.items()}).score(["ab", "a"])
    assert 10 ** score == pytest.approx([0.1 + 0.3 * 0.1 + 0.1 * 0.2 + 0.1 * 0.2 * 0.1, 0.3 + 0.1 * 0.2])


def test_token_counts_over_blocks(spark, scratch):
    files = {"a.bin": [5, 6, 9, 9, 7, 9], "b.bin": [1, 2, 3, 4, 5, 6, 7, 8], "c.bin": [], "d.bin": [9]}
    for name, ids in files.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(np.array(ids, "<u2").tobytes())
    found = token_counts.document_tokens(spark, f"file://{scratch}", 9, block_tokens=3).collect()
    got = sorted((r.path[-5:], r.document, r.start, r.n_tokens, r.ended) for r in found)
    assert got == [("a.bin", 0, 0, 2, True), ("a.bin", 1, 3, 0, True), ("a.bin", 2, 4, 1, True), ("b.bin", 0, 0, 8, False), ("d.bin", 0, 0, 0, True)]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file()).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert likelihood.score_documents(none, tokenizer_file()).count() == 0
    assert quality.filter_documents(none).count() == 0
