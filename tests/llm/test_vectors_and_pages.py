"""Vector near-duplicates and web archives against plain Python, on made-up rows."""

import base64
import hashlib

import numpy as np
import pytest

from perilstack.llm import embedding_dedup, web_archive


@pytest.mark.parametrize("number", ["double", "float"])
def test_vector_links_match_brute_force(spark, number):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(size=20) * 0.15).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, rows[0][1], None), (203, None, 0), (204, [0.0] * 20, 0)]
    rows += [(205, [None, *rows[0][1][1:]], 0), (206, [float("nan"), *rows[0][1][1:]], 0), (207, [], 0), (208, rows[0][1][:8], 0)]
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{number}>, label int")).collect()}
    usable = [(i, np.array(v), k) for i, v, k in rows if k is not None and i not in (203, 204, 205, 206, 207)]
    links = {i: {j for j, w, m in usable if i != j and k == m and len(v) == len(w)
                 and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93} for i, v, k in usable}
    component = {i: i for i, _, _ in rows}
    for _ in range(20):
        for i, near in links.items():
            component[i] = min([component[i], *(component[j] for j in near)])
    assert {i: (r["n_links"], r["component_id"]) for i, r in found.items()} == {
        i: (len(links.get(i, ())), component[i]) for i, _, _ in rows
    }


def test_archived_pages_read_back_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "CHUNK_BYTES", 10)
    pages = [(1, "http://a.example/x y", "<p>é" * 9), (2, None, None), (3, "u", ""), (4, "u", "<p>é" * 9), (5, "u", "WARC/1.1\r\n\r\n")]
    chunks = web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    whole = {}
    for c in sorted(chunks, key=lambda c: (c["record_id"], c["chunk"])):
        data = whole[c["record_id"]] = whole.get(c["record_id"], b"") + bytes(c["data"] or b"")
        if c["record_type"] == "response":
            assert (c["bytes_so_far"], c["digest_so_far"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    revisits = {c["record_id"]: (c["refers_to"], c["bytes_so_far"]) for c in chunks if c["record_type"] == "revisit"}
    assert revisits == {"urn:page:1": ("urn:page:4", 45), "urn:page:2": ("urn:page:3", 0)}
    assert whole["urn:page:4"] == pages[3][2].encode() and whole["urn:page:5"] == pages[4][2].encode()
