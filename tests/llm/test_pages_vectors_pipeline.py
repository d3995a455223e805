"""Archives, vectors and the pipeline on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np

from tests.conftest import data_dir
from tidemart.llm import similar_vectors, warc
from tidemart.session import new_run_dir


def test_archives_round_trip_with_revisits(spark):
    page = "<html>" + "é" * 100
    rows = [(3, "http://a/\r\nb", page), (1, None, page), (2, "http://c", "short"), (4, "http://d", "short"), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n\r\n" * 20)]
    folder = new_run_dir(spark, "test-archives")
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r["page_id"]: r for r in warc.read(spark, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {k: ("revisit", 1) if k == 3 else ("response", None) for k in range(1, 7)}
    for k, _, html in rows:
        data = (html or "").encode()
        assert (got[k]["payload_bytes"], got[k]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert k == 3 or bytes(got[k]["payload"]) == data


def test_long_pages_have_files_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHORT_PAGE_BYTES", 50)
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 32)
    rows = [(k, "u", chr(65 + k % 26) * size + str(k)) for k, size in enumerate([10] * 40 + [500] * 5 + [9_000, 70_000, 700_000])]
    folder = new_run_dir(spark, "test-archives")
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    got = warc.read(spark, folder).collect()
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in got} == {k: html for k, _, html in rows} and len(got) == len(rows)
    together = {}
    for r in got:
        together.setdefault(r["file"], []).append(r["payload_bytes"])
    assert sorted(len(sizes) for sizes in together.values()) == [1, 1, 1, 1, 2, 2, 8, 32]


def test_gzip_members_longer_than_a_piece_are_read():
    payloads = [np.random.default_rng(k).bytes(size) for k, size in enumerate((200_000, 65_536, 10, 131_072))]
    data = b"".join(gzip.compress(record(k, payload)) for k, payload in enumerate(payloads))
    assert [r.payload for r in warc.salvage(data)] == payloads


def record(k: int, payload: bytes) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{k}>\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}\r\n"
    return f"{head}Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_damaged_archives_lose_only_the_damaged_records():
    # The damage is made for the test: a changed byte, a cut member and stray bytes.
    records = [record(k, bytes([65 + k]) * 500) for k in range(5)]
    for pack in (bytes, gzip.compress):
        parts = [pack(r) for r in records]
        middle = len(parts[1]) // 2
        parts[1] = parts[1][:middle] + b"\x00\x01" + parts[1][middle + 2 :]
        parts[3] = parts[3][: len(parts[3]) // 2]
        data = b"".join(parts) + b"stray"
        found = list(warc.salvage(data))
        assert [r.headers["warc-record-id"] for r in found if r.headers] == [f"<urn:page:{k}>" for k in (0, 2, 4)]
        gaps = [(r.start, r.end) for r in found if not r.headers]
        edges = np.cumsum([0, *map(len, parts)]).tolist()
        assert gaps == [(edges[1], edges[2]), (edges[3], edges[4]), (edges[5], len(data))]


def test_vector_links_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[k % 30] + rng.normal(size=16) * 0.08).tolist() for k in range(300)]
    labels = [k % 3 if k % 7 else 0 for k in range(300)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, [float("nan")] * 16, None, [], [1.0, None], [2.0] * 4, [1.0] * 4, vectors[1]]
    labels += [labels[0], labels[0], 0, 0, 0, 0, 0, 0, 0, None]
    rows = [(k, v, label, "x") for k, (v, label) in enumerate(zip(vectors, labels))]
    got = {r["vec_id"]: r for r in similar_vectors.duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, links string")).collect()}
    usable = lambda v: v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v)
    n = len(rows)
    near = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(i):
            a, b = vectors[i], vectors[j]
            if labels[i] is not None and labels[i] == labels[j] and usable(a) and usable(b) and len(a) == len(b):
                near[i, j] = near[j, i] = np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.98
    component = np.arange(n)
    for _ in range(n):
        component = np.minimum(component, np.where(near, component, n).min(axis=1))
    assert near.any()
    assert [tuple(got[k]) for k in range(n)] == [(k, near[k].sum(), component[k], component[k] == k) for k in range(n)]


def test_pipeline_stages_keep_the_columns_and_shrink_the_corpus(spark):
    import corpus_pipeline

    folder = data_dir("odd")
    docs = corpus_pipeline.jobs.table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns and 0.8 * before <= docs.count() <= before
        before = docs.count()
    assert docs.groupBy("doc_id").count().where("count > 1").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == before


def test_pipeline_decides_for_each_row_whatever_its_id(spark, tmp_path):
    import corpus_pipeline

    # Texts and addresses are made up for the test.
    story = "the quick brown fox jumps over the lazy dog while seventeen small owls watch from the old oak tree"
    item = "which of these fourteen words would a careful reader expect to find in an exam"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    schema = "doc_id long, text string, n_chars long"
    make = lambda rows: spark.createDataFrame([(k, text, len(text)) for k, text in rows], schema)
    run = lambda stage, rows: sorted(((r["doc_id"] or 0, r["text"]) for r in stage(spark, make(rows), str(tmp_path)).collect()))

    other = "nothing in this sentence is like any of the others that stand in this small table"
    rows = [(7, story), (3, story), (3, story), (None, story), (None, other), (None, other), (3, "short text of its own")]
    assert run(corpus_pipeline.keep_one_of_similar, rows) == [(0, other), (3, "short text of its own"), (3, story)]
    assert run(corpus_pipeline.drop_contaminated, [(None, item), (1, item), (1, story), (None, story)]) == [(0, story), (1, story)]
    mails = [(None, "write to ann@mail.example.com"), (5, "ask bob@mail.example.com"), (5, "no address here"), (5, "or eve@mail.example.com today")]
    mask = corpus_pipeline.personal_data.MASK
    assert run(corpus_pipeline.mask_personal_data, mails) == [(0, f"write to {mask}"), (5, f"ask {mask}"), (5, "no address here"), (5, f"or {mask} today")]
