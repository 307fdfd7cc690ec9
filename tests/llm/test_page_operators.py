"""Web archives, URL rules and embedding groups against brute force, on rows made up for the tests."""

import base64
import hashlib

import numpy as np
from fleetlens.llm.components import connected_components
from fleetlens.llm.embeddings import near_embeddings
from fleetlens.llm.url_rules import UrlRule, judge_urls
from fleetlens.llm.warc import read_warc, write_warc
from pyspark.sql import functions as F

PAGES = "page_id long, url string, html string, shard int"


def test_archives_return_every_page(spark, tmp_path):
    bodies = ["<p>a</p>", "<p>ä</p>" * 900, None, "", "<p>a</p>", "WARC/1.1\r\n\r\n", "<p>a</p>"]
    rows = [(i, f"http://x.com/{i}\r\n", b, 7) for i, b in enumerate(bodies)] + [(6, None, bodies[6], 7), (None, "u", "<p>a</p>", 7)]
    folder = str(tmp_path / "warc")
    manifest = write_warc(spark.createDataFrame(rows, PAGES).repartition(3), folder, file_bytes=500)
    found = sorted((tuple(r)[:5] for r in read_warc(manifest, folder).collect()), key=str)
    firsts, expected = {}, []
    for page, _, body, _ in rows:
        payload = (body or "").encode()
        first = firsts.setdefault(payload, page) if page is not None else None
        revisit = first is not None and (page != first)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, "revisit" if revisit else "response", first if revisit else None))
    assert found == sorted(expected, key=str)
    assert len({r.file for r in manifest.collect()}) > 1
    again = write_warc(spark.createDataFrame(rows, PAGES).repartition(5), str(tmp_path / "again"), file_bytes=500)
    for name in {r.file for r in again.collect()}:
        assert (tmp_path / "again" / name).read_bytes() == (tmp_path / "warc" / name).read_bytes()
    assert write_warc(spark.createDataFrame([], PAGES), folder).count() == 0


def test_archives_are_cut_by_size(spark, tmp_path):
    # Made-up pages of hexadecimal digits, about 22 MB when compressed.
    html = F.expr("array_join(transform(sequence(1, 500), i -> sha2(concat(id, '-', i), 256)), '')")
    pages = spark.range(1_200).select(F.col("id").alias("page_id"), F.lit("http://x.com/").alias("url"), html.alias("html"))
    files = write_warc(pages, str(tmp_path / "warc")).orderBy("file").collect()
    assert [r.shard for r in files] == [0, 0]
    assert 16 << 20 <= files[0].bytes < 17 << 20
    assert sum(r.records for r in files) == 1_200


def test_longest_rule_decides(spark):
    rules = [UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow"), UrlRule("net/*/ads", "block")]
    cases = {
        "http://Example.COM/en/1?x=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.net/x/y/adsense": ("a.net", "/x/y/adsense", "net/*/ads", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(cases)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == cases
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, [], default="block").collect()} == {"block"}


def test_near_embeddings(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    vectors = np.vstack([centres[rng.integers(0, 12, 300)] + 0.12 * rng.standard_normal((300, 16)), centres[:5], centres[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [], 0), (904, vectors[0].tolist(), None), (905, [None] + [1.0] * 15, 0)]
    found = {r.vec_id: r for r in near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(vectors), dtype=bool)
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= near.sum(axis=1)).all() and links.sum() > 0.995 * near.sum()
    component = np.arange(len(vectors))
    for _ in range(len(vectors)):
        component = np.minimum(component, np.where(near, component, len(vectors)).min(axis=1))
    assert [found[i].component_id for i in range(len(vectors))] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(60)] + [(100, 101), (101, 100), (200, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}
