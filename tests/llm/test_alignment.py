"""Token alignment, k-means and main-text extraction against brute force. All texts and pages are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logweave.llm import centroid_clusters, main_text
from logweave.llm.byte_bpe import byte_characters


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def token_spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends, strict=False))


def aligned_by_hand(texts, folder):
    """Every pair of tokens compared, document by document."""
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces, to_byte = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model")), byte_characters()
    piece = lambda i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    found, times = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelled = [bytes(to_byte[c] for c in byte_level.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            found.append(None)
            continue
        spans_a, spans_b = map(token_spans, spelled)
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if s < f and t < e]
        shared = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        inside = lambda ids, spans, low, high: ",".join(str(x) for x, (_, e) in zip(ids, spans, strict=True) if low < e <= high)
        groups = [f"{inside(a, spans_a, low, high)}|{inside(b, spans_b, low, high)}" for low, high in zip([0, *shared], shared, strict=False)]
        times.update(links)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (_, second), n in times.items():
        most[second] = max(n, most.get(second, 0))
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (*f[:3], len(f[3]), sum(times[link] == most[link[1]] for link in f[3]), sum(times[link] for link in f[3]), f[4]) for f in found]


def clustered_by_hand(ids, vectors, clusters, rounds, seed):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:clusters]]
    for last in [False] * rounds + [True]:
        apart = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if last:
            return {i: (int(c), int(row[c]), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, row in zip(ids, nearest, apart, strict=True)}
        centroids = np.array([vectors[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)])


@pytest.mark.parametrize("spread", [0.01, 0.5, 3_000.0])
def test_clusters_equal_comparing_all_centroids(spark, spread):
    """With a small spread most vectors are equal, so that ties and empty clusters occur."""
    data = np.random.default_rng(1).normal(scale=spread, size=(400, 6)).astype(np.float32)
    odd = [(900, None), (901, [1.0] * 5), (902, [float("nan")] * 6), (903, [None] + [1.0] * 5), (904, [float("inf")] * 6)]
    vectors = spark.createDataFrame(list(enumerate(data.tolist())) + odd, "vec_id long, embedding array<float>").repartition(3)
    found = centroid_clusters.cluster_vectors(vectors, clusters=12, size=6, rounds=4, seed=2).collect()
    steps = np.floor(data.astype(np.float64) * 256).astype(np.int64)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == clustered_by_hand(range(400), steps, 12, 4, 2)
    sums = Counter()
    for r in found:
        sums[r.cluster] += r.distance
    assert all((r.cluster_inertia, r.inertia) == (sums[r.cluster], sum(sums.values())) for r in found)


def test_clusters_of_odd_tables(spark):
    rows = [(None, [1e30, -1e30], 1), (1, [0.0, 0.0], 1), (1, [0.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    found = centroid_clusters.cluster_vectors(vectors, clusters=5, size=2, rounds=2, seed=2)
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert centroid_clusters.cluster_vectors(vectors.filter("false"), 5, 2, 2, 2).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h1>The site</h1></header><ul class=menu><li><a href=/>Home</a><li><a href="/a>b">News</a></ul>{body}
<footer>&copy; someone</footer><script>var t = "<p>x</p>";</script></body></html>"""


@pytest.mark.parametrize(("body", "text"), [
    ("<article><h2>Fish &amp; chips</h2><p>One <b>bold</b>\n word<br>here.<p>Two.<aside>Other</aside></article>", "Fish & chips\nOne bold word here.\nTwo."),
    ("<div id=content><p>a &lt;p&gt; b</p><ul><li>x<li>y</ul><div class='ad-slot'>Buy</div><table><tr><td>1<td>2</table></div>", "a <p> b\nx\ny\n1\n2"),
    ("<main><article><header><h1>Title</h1></header><p>Short.</p></article><section class=comments><article><p>I do not agree with any of this.</p></article></section></main>", "Title\nShort."),
    ("<form><label>Your name</label><div class='article'><p>Text in a form.</p></div><button>Go</button></form>", "Text in a form."),
    ("<article><p>Seen</p><p hidden>Unseen</p><!-- <p>Comment</p> --></article>", "Seen"),
    ("", ""),
])
def test_main_text(body, text):
    assert main_text.extract([PAGE.format(body=body)], main_text.train_tree()) == [text]


def test_main_text_without_names():
    """Only lengths and links tell menus from text here."""
    menu = "".join(f"<div><a href=/{i}>Entry {i}</a></div>" for i in range(5))
    story = ["word " * 59 + "end", "word " * 39 + "end"]
    page = menu + "".join(f"<div>{s}</div>" for s in story) + menu
    assert main_text.extract([page], main_text.train_tree()) == ["\n".join(story)]


def test_tree_on_pages_it_has_not_seen():
    """Each labelled page is judged by a tree grown without it."""
    pages = list(main_text.labelled_pages(main_text.BLOCKS))
    right = total = 0
    for i, (blocks, kept) in enumerate(pages):
        others = pages[:i] + pages[i + 1:]
        tree = main_text.grow(np.concatenate([main_text.features(b) for b, _ in others]), np.array([k for _, ks in others for k in ks]))
        right += int((main_text.decide(tree, main_text.features(blocks)) == np.array(kept)).sum())
        total += len(kept)
    assert right / total > 0.85


def test_main_text_of_odd_rows(spark):
    rows = [(1, None, None, 0), (2, "u", "", 0), (3, "u", "<p>" + "word " * 100_000, 0), (None, "u", "<", 0), (3, "u", "<a <a", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = main_text.main_texts(pages).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in found) == [(0, 1), (1, 0), (2, 0), (3, 0), (3, 499_999)]
    assert main_text.main_texts(pages.filter("false")).count() == 0
