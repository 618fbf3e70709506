"""Packing, fingerprints, word pieces, page texts and shards against plain computations on small rows."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm.bpe import encoder, read_vocabulary
from logloom.operators.graph import connected_components
from logloom.llm.packing import fill_windows, pack_documents
from logloom.llm.pages import common_lines, extract_text, own_lines, read_lines
from logloom.llm.pieces import MARKER, PieceModel, encode_documents
from logloom.llm.sharding import draw_hypergeometric, matrix_row, shuffle_into_shards
from logloom.llm.simhash import close_fingerprints, drop_near_duplicates, near_duplicates

# Made up for the tests: texts with odd white space, symbols, copies and near copies.
LONG = " ".join(f"word{i % 97}x{i}" for i in range(3_000))
TEXTS = [None, "", "   \t\n", "one", "Hello  World,\n\nit's 42 degrees…", "日本語 🙂 é x", "hello  world,\n\nit's 42 degrees…", LONG, LONG, LONG + " end", "a b c d e", "A B C D E"]
SCHEMA = "doc_id long, text string, fingerprint int, shard string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 7, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "one", 7, "x", "y")], SCHEMA).repartition(3)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packed_pieces_hold_every_token_once(docs):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = pack_documents(docs, vocabulary("byte_bpe_50k.json"), capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for doc, pieces in by_doc.items():
        text = "one" if doc is None else TEXTS[doc] or ""
        expected = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        copies = 2 if doc == 4 else 1
        for start in {piece.start for piece in pieces}:
            same = [piece for piece in pieces if piece.start == start]
            assert len(same) == copies
            for piece in same:
                assert np.frombuffer(piece.ids, "<u4").tolist() == expected[start : start + piece.length]
        assert sum(piece.length for piece in pieces) == copies * len(expected)
    for pieces in by_sequence.values():
        end = 0
        for piece in sorted(pieces, key=lambda piece: piece.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 64


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x" * 2_000_000, "日本" * 100_000, "one<|endoftext|> two"], ids=["spaces", "lines", "letters", "unspaced", "marker"])
def test_ids_of_long_runs_and_markers_are_the_tokenizers(text):
    expected = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert encoder(read_vocabulary(vocabulary("byte_bpe_50k.json")))(text).tolist() == expected


def test_windows_are_nearly_full():
    lengths = np.random.default_rng(1).integers(1, 513, 600)
    window_of = fill_windows(lengths, 1024)
    totals = np.bincount(window_of, lengths)
    assert totals.max() <= 1024 and lengths.sum() / (1024 * len(totals)) > 0.97
    assert fill_windows(np.array([1024]), 1024).tolist() == [0]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    prints = {i: plain_fingerprint(text) for i, text in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.fingerprint % 2**64 == plain_fingerprint("one")
        else:
            assert (row.fingerprint % 2**64, row.component_id) == (prints[row.doc_id], group[row.doc_id])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(row.doc_id for row in kept.collect()) == Counter([*set(group.values()), None])


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_crowded_blocks_give_the_same_groups(spark, crowd):
    rng = random.Random(crowd)
    values = {rng.getrandbits(63) for _ in range(20)}
    for value in list(values):
        for _ in range(6):
            value ^= 1 << rng.randrange(63)
            values.add(value)
    links = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), crowd=crowd)
    found = {row.node: row.component for row in connected_components(links).collect()}
    group = {v: v for v in values}
    for _ in range(8):
        for a in values:
            group[a] = min(group[b] for b in values if (a ^ b).bit_count() <= 2)
    assert {v: found.get(v, v) for v in values} == group


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (None, 5), (201, 200), (200, 201)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def pieces():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        return PieceModel(file.read())


def test_pieces_are_the_most_likely_split(pieces):
    score = {pieces.pieces[i]: s for i, s in zip(pieces.ids.tolist(), pieces.scores)}
    words = [MARKER + word for word in f"{TEXTS[4]} {TEXTS[5]} internationalisation aaaaaaaaaaaaaaaa".split(" ")]
    for word, packed in zip(words, pieces.encode_words(words)):
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                own = score.get(word[start:end], pieces.scores.min() - 10 if end - start == 1 else -np.inf)
                best[end] = max(best[end], best[start] + own)
        total, spelled = 0.0, 0
        for i in np.frombuffer(packed, np.int32).tolist():
            if i in pieces.byte_ids:
                spelled += (pieces.byte_ids.tolist().index(i) & 0xC0) != 0x80
            else:
                total += score[pieces.pieces[i]]
        assert total + spelled * (pieces.scores.min() - 10) == pytest.approx(best[-1])


def test_pieces_round_trip_and_decode_like_the_library(docs, pieces):
    library = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    encoded = encode_documents(docs, vocabulary("piece_bpe_32k.model"))
    assert encoded.columns == ["doc_id", "text", "fingerprint", "shard", "ids", "decoded"]
    for row in encoded.collect():
        assert row.decoded == row.text
        if row.text and not row.text.startswith(" "):
            assert library.decode(row.ids) == row.text


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(500):
        a, b = ([rng.choice(letters) for _ in range(rng.randrange(12))] for letters in ("abcdx", "abcdy"))
        table = defaultdict(int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i, j] = table[i - 1, j - 1] + 1 if a[i] == b[j] else max(table[i - 1, j], table[i, j - 1])
        own = common_lines(a, b)
        rest = iter(b)
        assert own == sorted(set(own)) and all(a[i] in rest for i in own)
        assert len(own) == (table[len(a) - 1, len(b) - 1] if a and b else 0)


# Made-up pages of one template without telling markup, and one with it.
TEMPLATE = "<html><head><title>t</title><script>x='<p>'</script></head><body><div>Site of things</div><p>{}</p><div>All rights reserved &copy;</div></body>"
MARKED = """<body><nav>Menu</nav><header>Top</header><article><header><h1>A &amp; B</h1></header><p>One<b>two</b>
 three<br>four<div class="ad box">Buy</div><ul><li class=share>Share<li>Item</ul><aside>Side</aside></article><section id="comments"><p>Nice!</section><footer>End"""


def texts_of(spark, rows, partitions):
    """Ids and texts of the pages, compared in so many ranges."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    for name, value in zip(before, (str(partitions), "false")):
        spark.conf.set(name, value)
    try:
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        return sorted((row.page_id, row.text) for row in extract_text(pages).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def text_of(page):
    return " ".join(line for line in own_lines(read_lines(page))[0] if line)


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_pages_lose_what_neighbours_share(spark, partitions):
    rows = [(1, "http://h.example/a/1", TEMPLATE.format("First text")), (2, "http://H.example/a/2?x=1", TEMPLATE.format("Second text"))]
    rows += [(3, "http://other.example/a", MARKED), (4, None, None), (5, None, ""), (6, "not a url", "plain &lt;text"), (3, "http://other.example/a", MARKED)]
    found = texts_of(spark, rows, partitions)
    marked = "A & B Onetwo three four Item"
    assert found == [(1, "First text"), (2, "Second text"), (3, marked), (3, marked), (4, ""), (5, ""), (6, "plain <text")]


@pytest.mark.parametrize("wrapper", ["div class='elementor-widget-container'", "div class='layout no-sidebar'", "div class=sidebar", "form"])
@pytest.mark.parametrize("body", ["article", "main", "div"])
def test_wrappers_around_the_page_are_no_asides(wrapper, body):
    page = f"<body><{wrapper}><nav>Menu</nav><{body}><p>A long story of the river</p></{body}><div class=share>Share</div></{wrapper.split()[0]}><footer>End</footer>"
    assert text_of(page) == "A long story of the river"


def test_copies_of_an_article_are_kept(spark):
    rows = [(i, f"http://h.example/{i}", "<nav>Menu</nav><article>Story</article><p>More</p>") for i in range(3)]
    assert texts_of(spark, rows, 2) == [(i, "Story") for i in range(3)]
    rows = [(i, f"http://h.example/{i}", TEMPLATE.format("Same text")) for i in range(3)]
    assert texts_of(spark, rows, 2) == [(i, "Site of things Same text All rights reserved ©") for i in range(3)]


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_a_template_goes_from_every_page_whatever_the_ranges(spark, partitions):
    """Copies, also between different pages, are compared with the next page that differs."""
    rows = [(i, f"http://h.example/{i:02d}", TEMPLATE.format(f"Text {i // 3 if i < 12 else i}")) for i in range(40)]
    assert texts_of(spark, rows, partitions) == [(i, f"Text {i // 3 if i < 12 else i}") for i in range(40)]


def test_shards_are_even_and_places_have_no_gaps(docs):
    many = docs.crossJoin(docs.sparkSession.range(17).withColumnRenamed("id", "copy"))
    rows = shuffle_into_shards(many, 5).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == sorted((17 * 14 + i) // 5 for i in range(5))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert Counter((row.doc_id, row.copy) for row in rows) == Counter((row.doc_id, row.copy) for row in many.collect())
    assert shuffle_into_shards(docs.limit(0), 5).count() == 0


def test_matrix_has_exact_sums_and_draws_follow_the_law():
    sizes, shards = np.array([7, 0, 13, 100, 1]), np.array([40, 41, 40])
    matrix = np.array([matrix_row(sizes, shards, part, 9) for part in range(5)])
    assert matrix.sum(axis=1).tolist() == sizes.tolist() and matrix.sum(axis=0).tolist() == shards.tolist() and matrix.min() >= 0
    rng = np.random.default_rng(0)
    ours = np.array([draw_hypergeometric(rng, 30, 50, 20) for _ in range(20_000)])
    theirs = np.random.default_rng(1).hypergeometric(30, 50, 20, 20_000)
    assert abs(ours.mean() - theirs.mean()) < 0.08 and abs(ours.var() - theirs.var()) < 0.15
    assert 0 <= draw_hypergeometric(rng, 3 * 10**10, 5 * 10**10, 10**9) <= 10**9


def test_byte_checksums_match(docs):
    row = pack_documents(docs, vocabulary("byte_bpe_50k.json")).where("doc_id = 3").selectExpr("crc32(ids) as crc", "ids").first()
    assert row.crc == zlib.crc32(row.ids)


@pytest.mark.parametrize("name", ["ad-slot", "cookie-banner", "comment-list", "newsletter-signup", "related-articles", "site_footer", "Ad"])
def test_parts_of_an_article_named_as_asides_go(name):
    page = f"<main><article class='no-sidebar has-comments'><p>One.</p><div class='x {name}'><p>Buy!</p></div><div class='elementor-widget'>Two.</div></article></main>"
    assert text_of(page) == "One. Two."


def test_teasers_outside_the_main_part_go():
    page = "<article>Teaser.</article><main><h1>Title</h1><article>Story.</article></main><article>Another.</article>"
    assert text_of(page) == "Title Story."
    assert text_of(page.replace("main", "div")) == "Teaser. Story. Another."
