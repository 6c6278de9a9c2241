"""Digests and verdicts of the corpus queries, against plain Python on made-up documents."""

from collections import defaultdict

import pytest

from amity.llm import queries
from tests.llm import reference

# Made-up documents; the card, address and phone numbers belong to nobody.
PROSE = "the house by the river was sold in spring and nobody has lived there since then but the garden is still full of roses"
TEXTS = [
    None, "", "  \n\t", PROSE, PROSE + " " + PROSE + " " + PROSE, "a b c",
    "write to ann@example.org, bob@example.com or +44 20 7946 0958; host 10.0.0.1 not 300.1.1.1",
    "card 4111 1111 1111 1111 and 4111 1111 1111 1112, \U0001F600 then eve@example.net",
    "\n".join([PROSE, "## $$ | <b>", "again", "again", ""]),
]
SOURCES = ["web", "books", None, "code", "Web", "web", "books", "web", "code"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", source, len(text or "")) for i, (text, source) in enumerate(zip(TEXTS, SOURCES))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def test_personal_data_digest(spark, folder):
    for r in queries.personal_data_spans(spark, folder).collect():
        spans = reference.personal_spans(TEXTS[r.doc_id])
        kinds = [kind for kind, _, _ in spans]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert r.base_sha256 == reference.spans_digest(spans)
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(r.spans.split(",")) | {""}


def test_quality_verdict(spark, folder):
    found = queries.document_quality(spark, folder).collect()
    for r in found:
        counts = reference.quality_counts(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.base_failed and r.kept)
    assert {r.doc_id for r in found if r.kept} >= {3} and len(found) == len(TEXTS)


def test_mix_targets(spark, folder):
    found = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    sizes = [len(reference.WORD.findall(text or "")) for text in TEXTS]
    total = defaultdict(int)
    for source, size in zip(SOURCES, sizes):
        total[source] += size
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(total), 1.5 * sum(sizes)
    while over := {s for s in free if left * weight[s] / sum(weight[f] for f in free) > 2 * total[s]}:
        target |= {s: 2 * total[s] for s in over}
        free, left = free - over, left - sum(2 * total[s] for s in over)
    target |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
    for i, r in found.items():
        assert (r.size, r.source_size) == (sizes[i], total[SOURCES[i]]) and r.target == pytest.approx(target[SOURCES[i]])
        assert r.taken in (0, r.size, 2 * r.size)
    assert len(found) == len(TEXTS)
